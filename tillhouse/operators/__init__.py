"""General-purpose DataFrame operators that scale under data skew."""
