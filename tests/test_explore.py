"""Tests for price bands, histograms, scaling, sampling and reshaping."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from quotemill.operators import explore, gaps, reshape
from tests.builders import panel, collect_sorted_rows


def test_price_band_uses_full_margin_without_reordering_bounds(spark):
    hourly_df = panel(spark, {1: [10.0, None], 2: [5.0]}).withColumn(
        "margin", lit(-2.0)
    )
    assert collect_sorted_rows(explore.price_band(hourly_df, item_id=1)) == [
        (1, 0, "item 1 prices", 10, 12, 8),
        (1, 1, "item 1 prices", None, None, None),
    ]


def test_histogram_bins_are_right_open_except_last(spark):
    hourly_df = panel(spark, {1: [0.0, 1.0, 3.0, 6.0, 10.0], 2: [5.0, 5.0]})
    counts = collect_sorted_rows(explore.price_change_histogram(hourly_df, bins=2))
    assert counts == [(1, 0, 0, 2, 2), (1, 1, 2, 4, 3), (2, 1, 0, 0.5, 2)]


def test_histogram_handles_rounding_error_at_bin_edges(spark):
    histogram_df = explore.price_change_histogram(
        panel(spark, {1: [0.0, 29.0, 129.0]}), bins=100
    )
    assert int(29 / 100 * 100) == 28
    assert collect_sorted_rows(histogram_df, "bin") == [(0,), (29,), (99,)]

    histogram_df = explore.price_change_histogram(panel(spark, {1: [0.0, 0.07, 0.0]}))
    assert int(0.07 * 500 / (2 * 0.07)) == 249
    assert collect_sorted_rows(histogram_df, "bin") == [(0,), (250,), (499,)]


@pytest.mark.parametrize(
    ("scale", "expected"),
    [(explore.standardize, [-1, 0, 1]), (explore.minmax_scale, [0, 0.5, 1])],
)
def test_scaling_returns_null_for_constant_and_missing_prices(spark, scale, expected):
    scaled_df = scale(
        panel(spark, {1: [1.0, 2.0, 3.0, None], 2: [4.0, 4.0], 3: [5.0], 4: [None]})
    )
    assert [value for *_, value in collect_sorted_rows(scaled_df)] == expected + [
        None
    ] * 5


def test_sample_returns_full_series_for_distinct_items(spark):
    hourly_df = panel(spark, {item: [1.0] * (1 + item % 3) for item in range(20)})
    expected_ids = sorted(
        range(20), key=lambda item: hashlib.md5(f"7:{item}".encode()).hexdigest()
    )[:4]
    sample_df = explore.sample_items(hourly_df.repartition(5), size=4, seed=7)
    assert collect_sorted_rows(sample_df) == [
        row for row in collect_sorted_rows(hourly_df) if row[0] in expected_ids
    ]
    assert explore.sample_items(hourly_df, size=99).count() == hourly_df.count()


def test_previews_and_distinct_values_are_sorted(spark):
    hourly_df = panel(spark, {10: [1.0], 9: {5: 3.0, 2: 2.0}}).repartition(3)
    assert [row.price for row in explore.sort_series(hourly_df).collect()] == [2, 3, 1]
    assert [row.price for row in explore.first_n(hourly_df, 2).collect()] == [2, 3]
    names = explore.sorted_distinct(hourly_df, "name").collect()
    assert [row.name for row in names] == ["item 10", "item 9"]


@pytest.fixture
def scaled(spark):
    series = {
        1: {2: 5.0, 0: 5.0, 1: None},
        2: [None],
        3: {1: 3.0},
        4: {0: 4.0, 3: None},
        5: [6.0],
    }
    item_names = ["b", "\U0001d11e", "Z", "b", "\uff5e"]
    replacements = {
        f"item {item}": name for item, name in enumerate(item_names, start=1)
    }
    return (
        panel(spark, series)
        .replace(replacements)
        .withColumnRenamed("price", "price_scaled")
    )


def test_series_vectors_keep_duplicate_values_and_drop_nulls(scaled):
    vectors = collect_sorted_rows(
        reshape.build_series_vectors(scaled), "item_id", "point_count", "series"
    )
    assert vectors == [(1, 2, [5, 5]), (3, 1, [3]), (4, 1, [4]), (5, 1, [6])]


def test_matrix_orders_items_by_code_point_across_blocks(scaled):
    header_df = reshape.matrix_header(scaled)
    dense_df = gaps.densify(scaled)
    assert collect_sorted_rows(header_df, "position", "item_id") == [
        (0, 3),
        (1, 1),
        (2, 4),
        (3, 5),
        (4, 2),
    ]
    assert collect_sorted_rows(reshape.pivot_wide(dense_df, header_df, width=2)) == [
        (0, [None, 5, 4, 6, None], 3),
        (1, [3, None, None, None, None], 1),
        (2, [None, 5, None, None, None], 1),
        (3, [None] * 5, 0),
    ]
    assert collect_sorted_rows(
        reshape.build_matrix_blocks(dense_df, header_df, width=2)
    )[:3] == [
        (0, 0, [None, 5], 1),
        (0, 1, [4, 6], 2),
        (0, 2, [None], 0),
    ]
