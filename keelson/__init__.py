"""keelson: PySpark jobs for loading and maintaining warehouse tables.

The library keeps type-2 dimension histories, turns streams of CSV or JSON
sales messages into additive counters that survive restarts, moves person
rows in and out of relational databases over JDBC, and maps rows to and from
wide-column cells that can be queried in SQL.  Every job is a plain Spark
DataFrame / SQL / Structured Streaming plan; the caller owns the session.
"""

__version__ = "0.1.0"
