"""Reports on the gold tables.

Each report is a Spark SQL template with ``{name}`` placeholders for gold tables. A SQL view
resolves its tables on every read and can be registered in a catalog for sessions that don't have
this package installed.
"""
