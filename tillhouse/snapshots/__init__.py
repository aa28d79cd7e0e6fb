"""Snapshot layer: SCD Type 2 history of master data, including the raw record for each version."""
