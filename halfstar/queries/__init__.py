"""Predefined queries. Each takes a SparkSession and a data directory and returns one DataFrame.

The directory contains the tables defined in `halfstar.sources.tables`. Queries that write tables also
accept an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a matching `<module>_sql.py` with naive DuckDB reference SQL, one constant
per query. The tests compare the Spark results against this reference.
"""
