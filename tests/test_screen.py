"""Tests for the liquidity and coverage screens and the hourly panel."""

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from quotemill.operators import screen
from tests.builders import at, catalog, prices, quote, collect_sorted_rows


def get_item_ids(df):
    return {item_id for (item_id,) in collect_sorted_rows(df, "item_id")}


def test_liquidity_screen_uses_exclusive_threshold_and_ignores_duplicates(spark):
    quotes = [
        quote(1, 0, 1, 10_000_000),
        quote(2, 0, 1, 10_000_001),
        quote(2, 1, None, 5),
        *[quote(3, 0, 1, 19_000_000)] * 9,
        quote(3, 1, 1, 0),
        quote(4, 0, None, None),
        (5, at(0), 1.0, 1, 1e9, 10**9),
        quote(6, 0, 2.0**31, 2**62),
    ]
    liquid_df = screen.liquid_items(screen.distinct_quotes(prices(spark, quotes)))
    assert collect_sorted_rows(liquid_df, "item_id", "datetime") == [
        (2, 0),
        (2, 1),
        (6, 0),
    ]


def test_coverage_rounds_half_to_even_and_ignores_hours_of_illiquid_items(spark):
    lengths = {1: 30, 2: 28, 3: 27}
    quotes = [
        quote(item_id, hour)
        for item_id, length in lengths.items()
        for hour in range(length)
    ]
    assert get_item_ids(screen.filter_covered_items(prices(spark, quotes))) == {1, 2}
    quotes += [quote(3, 0)] * 5 + [quote(4, hour, volume=1) for hour in range(60)]
    assert get_item_ids(screen.build_screened_panel(prices(spark, quotes))) == {1, 2}
    low_threshold_df = screen.build_screened_panel(
        prices(spark, quotes), min_traded=0, coverage=0.5
    )
    assert get_item_ids(low_threshold_df) == {1, 4}


def test_required_count_avoids_floating_point_error(spark):
    required_count_df = spark.range(1).select(screen.required_count(lit(150), 0.07))
    assert round(150 * 0.07) == 11
    assert collect_sorted_rows(required_count_df) == [(10,)]


def test_price_metrics_propagate_nulls(spark):
    quotes = [(1, at(0), 10.0, 2**62, 14.0, 2**62), (2, at(0), 10.0, 3, None, None)]
    metrics = screen.compute_price_metrics(prices(spark, quotes))
    panel = screen.attach_names(metrics, catalog(spark, {1: "a"}))
    assert collect_sorted_rows(panel) == [
        (1, "a", 0, 12, -4, 2.0**63),
        (2, None, 0, None, None, None),
    ]


@pytest.mark.parametrize("max_heavy_items", [1_000, 0])
def test_deduplicates_skewed_items_on_both_code_paths(
    spark, monkeypatch, max_heavy_items
):
    monkeypatch.setattr(screen, "_MAX_HEAVY_ITEMS", max_heavy_items)
    unique_df = prices(
        spark, [quote(item_id, hour) for item_id in range(3) for hour in range(4)]
    )
    copy_index = explode(
        sequence(lit(1), when(col("item_id") == 0, 20_000).otherwise(2))
    )
    skewed_df = unique_df.withColumn("copy", copy_index).drop("copy")
    assert collect_sorted_rows(
        screen.distinct_quotes(skewed_df)
    ) == collect_sorted_rows(unique_df)


@pytest.mark.parametrize("row_count", [50_000, 200_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, row_count):
    monkeypatch.setattr(screen, "TASK_QUOTES", 5_000, raising=False)
    item_id = floor(col("id") / 10)
    hour = timestamp_seconds(col("id") % 10 * 3600)
    quotes_df = spark.range(row_count).select(
        item_id.alias("item_id"), hour.alias("datetime")
    )
    partition_counts = (
        screen.distinct_quotes(quotes_df).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == row_count and max(sizes) < 7_500
