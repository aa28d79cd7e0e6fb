"""Analytics jobs on the silver tables.

Each job takes the landing log directory and, optionally, the directory of an existing warehouse.
If a warehouse is given, the job reads its materialized tables instead of recomputing them from
the feeds.
"""
