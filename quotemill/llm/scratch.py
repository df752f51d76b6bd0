"""Intermediate tables written to shared storage so they survive executor loss."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import resolve_workdir

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class Scratch:
    """Context manager for a temporary directory of Parquet tables under ``spark.checkpoint.dir``.

    Unlike checkpoints, these tables support column pruning and give the optimizer accurate size
    statistics. The directory gets a random name and is deleted on exit, so results must be
    checkpointed before leaving the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = resolve_workdir(spark)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table and return a DataFrame that reads from it."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
