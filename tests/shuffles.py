"""Measure a job's shuffle size from the shuffle files in a local Spark session's scratch directories."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size in bytes of the shuffle files it created."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
