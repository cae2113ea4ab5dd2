"""Predefined queries over a folder of census tables, each taking ``(spark, folder)``.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module holds
the DuckDB reference SQL that the tests use to verify the corresponding query module.
"""
