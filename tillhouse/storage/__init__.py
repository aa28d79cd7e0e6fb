"""Parquet tables with atomic commits and merge operations."""
