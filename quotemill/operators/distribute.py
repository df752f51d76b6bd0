"""Partitioning helpers that avoid skew and low parallelism in standard Spark operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.session import materialize


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, avoiding a single-partition sort.

    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions. One row per partition is collected and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, start_index = [], 0
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, start_index - min_id))
        start_index += row_count
    schema = schemas.record(_part=schemas.INT, _shift=schemas.LONG)
    joined_df = sorted_df.join(
        broadcast(create_local_df(df.sparkSession, schema, offsets)), "_part"
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(index_col)
    )


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, join_key: str, rows_per_salt: int = 64
) -> DataFrame:
    """Inner join on ``join_key``, salting keys that have many rows in ``skewed_df``.

    Adaptive query execution can't detect skew in the output of a many-to-many join. Each hot key
    is therefore split into salt buckets, each with a subset of ``skewed_df`` and a full copy of
    the matching rows in ``other_df``.
    """
    salt_counts_df = skewed_df.groupBy(join_key).agg(
        ceil(count("*") / rows_per_salt).alias("_lanes")
    )
    salt = pmod(xxhash64(*skewed_df.columns), coalesce("_lanes", lit(1)))
    salted_df = skewed_df.join(
        salt_counts_df.where(col("_lanes") > 1), join_key, "left"
    ).select(*skewed_df.columns, salt.alias("_lane"))
    replicated_df = other_df.join(salt_counts_df, join_key).select(
        *other_df.columns, explode(sequence(lit(0), col("_lanes") - 1)).alias("_lane")
    )
    return (
        replicated_df.repartition(join_key, "_lane")
        .join(salted_df, [join_key, "_lane"])
        .drop("_lane")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with at least one partition per core.

    Spark sizes partitions by bytes, which leaves cores idle when rows are small but expensive to
    process.
    """
    materialized_df = materialize(df)
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    if materialized_df.rdd.getNumPartitions() >= min_partitions:
        return materialized_df
    return materialize(materialized_df.repartition(min_partitions))
