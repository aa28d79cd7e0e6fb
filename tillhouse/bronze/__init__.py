"""Bronze layer: the current version of every raw document, with audit columns."""
