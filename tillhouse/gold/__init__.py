"""Gold layer: a star schema with five dimension tables and two fact tables."""
