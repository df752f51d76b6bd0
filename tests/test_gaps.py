"""Tests for detecting and filling gaps in each item's time series."""

from quotemill.operators import gaps
from tests.builders import panel, collect_sorted_rows


def test_fill_missing_imputes_item_mean_at_hours_present_in_panel(spark):
    sparse_df = panel(
        spark, {1: {0: 10.0, 3: 30.0}, 2: {0: 1.0, 1: None, 3: 3.0}, 3: {1: None}}
    )
    sparse_df = sparse_df.replace("item 1", None)
    filled_df = gaps.fill_missing(sparse_df)
    assert collect_sorted_rows(
        filled_df, "name", "datetime", "price", "volume", "imputed"
    ) == [
        (None, 0, 10, 2, False),
        (None, 1, 20, 2, True),
        (None, 3, 30, 2, False),
        ("item 2", 0, 1, 2, False),
        ("item 2", 1, 2, 2, False),
        ("item 2", 3, 3, 2, False),
        ("item 3", 0, None, 2, True),
        ("item 3", 1, None, 2, False),
        ("item 3", 3, None, 2, True),
    ]
    assert collect_sorted_rows(gaps.item_time_grid(sparse_df)) == collect_sorted_rows(
        filled_df, "item_id", "name", "datetime"
    )


def test_gap_runs_include_leading_and_trailing_gaps_and_skip_unobserved_hours(spark):
    hours_by_item = {1: [0, 1, 2, 5, 6, 7, 8], 2: [1, 6], 3: [8], 4: [0]}
    sparse_df = panel(
        spark, {item: dict.fromkeys(hours) for item, hours in hours_by_item.items()}
    )
    assert collect_sorted_rows(gaps.gap_runs(sparse_df)) == [
        (2, 0, 0, 1),
        (2, 2, 5, 2),
        (2, 7, 8, 2),
        (3, 0, 7, 6),
        (4, 1, 8, 6),
    ]
