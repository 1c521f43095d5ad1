"""Predefined jobs. Each takes ``(spark, data_dir)``, reads that directory's tables and returns a DataFrame.

Jobs write any stored data to a new directory under ``spark.checkpoint.dir``; to choose the path, call
the underlying operator directly. The ``*_sql`` modules provide equivalent DuckDB queries to verify the
results independently.
"""
