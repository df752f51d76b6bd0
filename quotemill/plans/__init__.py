"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs write their tables to ``workdir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that read the clean panel take its cleaning config as ``rules``.
Given a ``workdir``, they reuse the panel published there, or publish it for subsequent jobs.

Most job modules have a companion ``*_sql`` module with equivalent DuckDB queries, which the tests
use as reference implementations.
"""
