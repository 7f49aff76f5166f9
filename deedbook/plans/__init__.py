"""Predefined queries, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified: queries that write use a new
warehouse under ``spark.checkpoint.dir``. Where a module's queries can be expressed in SQL, its ``*_sql`` counterpart
provides DuckDB reference implementations that the tests compare against.
"""
