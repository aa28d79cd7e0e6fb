"""Streaming queries that incrementally update tables from the landing logs.

Files can arrive weeks late and be corrected even later. None of that data may be dropped, so these
streams use no watermarks. State looked up by ID is held in Spark's state store, one small row per
ID. State looked up by date is held in tables, where each micro-batch reads and writes only the
affected partitions. Results are independent of batch boundaries and row order, and replaying a
batch after a restart is idempotent.
"""
