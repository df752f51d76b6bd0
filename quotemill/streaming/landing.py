"""Stream Parquet files from landing directories and process the available micro-batches."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quotemill.sources.files import Folder

# Maximum total file size per micro-batch, which also bounds reprocessing after a failure.
BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, with at least one file per batch."""
    if Folder(spark, path).is_file():
        # The file source only accepts a single file through a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    # The default maxFileAge would skip files more than a week older than the newest one.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_as_stream(
    archive: DataFrame, order_col: str, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay an archived table as a stream, with batches ordered by the unique ``order_col``.

    Rows above the high-water mark of ``landing_dir`` are range-partitioned into files, which are
    published one at a time in ascending order. Reruns are idempotent, even after a failure.
    """
    spark = archive.sparkSession
    landing = Folder(archive.sparkSession, landing_dir)
    num_partitions = max(archive.rdd.getNumPartitions(), 1)
    if file_names := [name for name in landing.names() if name.endswith(".parquet")]:
        high_water_mark = (
            spark.read.parquet(f"{landing_dir}/{file_names[-1]}")
            .agg(F.max(order_col))
            .first()[0]
        )
        archive = archive.where(col(order_col) > high_water_mark)
    staging_dir = f"{landing_dir}-drafts/{uuid.uuid4().hex}"
    if not archive.isEmpty():
        archive.repartitionByRange(num_partitions, order_col).write.parquet(staging_dir)
    landing.take_in_order(Folder(spark, staging_dir), ".parquet")
    return read_parquet_stream(spark, landing_dir, archive.schema, batch_bytes)


def process_available_batches(
    stream: DataFrame, handler: Callable[[DataFrame], None], checkpoint: str
) -> None:
    """Run ``handler`` on every currently available micro-batch, then stop.

    The next call resumes from ``checkpoint``. Failed batches are redelivered, so ``handler`` must
    be idempotent. For a streaming aggregation, each batch contains the updated groups.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
