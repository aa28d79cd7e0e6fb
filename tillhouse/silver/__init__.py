"""Silver layer: typed, cleaned and deduplicated tables, built from bronze documents."""
