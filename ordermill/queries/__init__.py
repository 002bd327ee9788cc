"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. Those that write tables use a scratch warehouse under
``spark.checkpoint.dir``; to keep the tables, call the job in ``plans`` or ``streaming`` with your own
warehouse. The ``*_sql`` modules provide equivalent DuckDB SQL queries as an independent check.
"""
