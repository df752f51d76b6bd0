from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from quotemill.llm.grouping import blocked_join, with_group_aggregates
from quotemill.llm.scratch import Scratch


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 0, with AQE and broadcast joins disabled."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.range(1000).select("id", (col("id") % 2 * col("id") % 100).alias("key"))
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_group_aggregates_match_window_without_partition_skew(skewed):
    totals = with_group_aggregates(
        skewed, ["key"], ["id"], first=(F.min, "id"), total=(F.sum, "id")
    )
    window = Window.partitionBy("key")
    expected = skewed.select(
        "key", "id", F.min("id").over(window), F.sum("id").over(window)
    )
    assert sorted(totals.collect()) == sorted(expected.collect())
    assert largest_partition_share(totals) < 0.35


def test_blocked_join_matches_inner_join_without_partition_skew(spark, skewed):
    right = skewed.toDF("other", "key").where(col("other") > 20)
    with Scratch(spark) as scratch:
        joined = blocked_join(skewed, right, "key", scratch)
        expected = skewed.join(right, "key")
        assert joined.exceptAll(expected).union(expected.exceptAll(joined)).isEmpty()
        assert largest_partition_share(joined) < 0.25


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), Scratch(spark) as scratch:
        data_file = Path(urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists()
        raise KeyError
    assert not data_file.parents[1].exists() and data_file.parents[2].exists()
