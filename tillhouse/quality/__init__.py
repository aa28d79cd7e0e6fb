"""Data quality: declarative checks on models and monitoring of source feeds."""
