"""LLM training data preparation: archives, text extraction, filtering, tokenization and sharding.

Operators take a DataFrame and input column names. Unless documented otherwise, they return every
input row with the output columns added. An output column replaces any input column of the same
name, other columns pass through, and empty input produces empty output. ``queries`` applies each
operator to the stored ``documents``, ``pages`` and ``benchmark`` tables.
"""
