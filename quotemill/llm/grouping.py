"""Aggregation and join helpers for data with heavily skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.llm.scratch import Scratch

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, size: Column, size_per_partition: int) -> int:
    """Return the partition count for a target partition size, with at least one per core."""
    total_size = df.agg(F.sum(size)).first()[0] or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(total_size / size_per_partition))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group aggregates to every row, like a window over ``keys`` but tolerant of skew.

    An aggregate is ``(F.min, column)``, or the same with ``F.max`` or ``F.sum``. Rows are salted by
    a hash of ``salt_cols``. Only a key's partial aggregates, one per salt, are shuffled to a single
    partition, and the results are joined back on key and salt. Keys must not be null.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), shuffle_partitions(df))
    )
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    aggregated_df = partial_df.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(aggregated_df, [*keys, "_salt"]).drop("_salt")


def blocked_join(
    left: DataFrame, right: DataFrame, key: str, scratch: Scratch, block_rows: int = 32
) -> DataFrame:
    """Inner join two DataFrames on a key that may be skewed on both sides.

    On each side, a key's rows are hashed into blocks of about ``block_rows``. Each pair of blocks
    is joined independently, which spreads both the input and the output of a hot key across tasks.
    """
    keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    block_counts_df = keys_df.groupBy(key).agg(
        ceil(count_if("is_left") / block_rows).alias("_lefts"),
        ceil(count_if(~col("is_left")) / block_rows).alias("_rights"),
    )
    block_counts_df = scratch.table(
        block_counts_df.where(least("_lefts", "_rights") > 0)
    )

    def salt_and_replicate(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        block = pmod(xxhash64(*df.columns), col(f"{block_col}s")).alias(block_col)
        other_blocks = explode(sequence(lit(0), col(f"{other_col}s") - 1)).alias(
            other_col
        )
        replicated_df = df.join(block_counts_df, key).select(
            *df.columns, block, other_blocks
        )
        return replicated_df.repartition(key, "_left", "_right")

    salted_left = salt_and_replicate(left, "_left", "_right")
    salted_right = salt_and_replicate(right, "_right", "_left")
    return salted_left.join(salted_right, [key, "_left", "_right"]).drop(
        "_left", "_right"
    )
