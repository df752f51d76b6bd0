"""Tests for operators that must keep work distributed across many tasks."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from quotemill.operators.distribute import (
    salted_join,
    ensure_min_partitions,
    with_row_index,
)
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_frame


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_row_index_is_contiguous_across_partitions(spark, uncoalesced):
    unsorted_df = spark.range(1000).select((col("id") * 7919 % 1000).alias("value"))
    indexed_df = with_row_index(unsorted_df, ["value"], "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(indexed_df) == [(value, value) for value in range(1000)]
    assert with_row_index(unsorted_df.limit(0), ["value"], "position").isEmpty()


def test_salted_join_spreads_skewed_key_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(3000).select(
        "id", greatest(col("id") - 2990, lit(0)).alias("key")
    )
    lookup_df = spark.range(15).select(
        (col("id") % 5).alias("key"), col("id").alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key")
    assert_same_frame(joined_df, lookup_df.join(skewed_df, "key"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_ensure_min_partitions_uses_default_parallelism(spark):
    df = ensure_min_partitions(spark.range(0, 100, 1, 1))
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert df.count() == 100
