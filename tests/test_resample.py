"""Tests for resampling an hourly panel into multi-hour buckets."""

import pytest

from quotemill.operators.resample import resample
from tests.builders import catalog, panel, collect_sorted_rows


def test_keeps_empty_buckets_and_drops_unnamed_items(spark):
    hourly_df = panel(
        spark, {1: {0: 10.0, 1: 20.0, 13: 40.0}, 2: [1.0], 3: [1.0], 4: [None]}
    )
    buckets = resample(hourly_df, catalog(spark, {1: "rope", 2: None, 4: "rope"}), 6)
    assert collect_sorted_rows(buckets) == [
        (1, "rope", 0, 15, 1, 4),
        (1, "rope", 6, None, None, 0),
        (1, "rope", 12, 40, 1, 2),
        (4, "rope", 0, None, 1, 2),
    ]


def test_buckets_align_to_midnight_before_first_row_per_item(spark):
    hourly_df = panel(spark, {1: {3: 1.0, 8: 2.0, 29: 3.0}, 2: {32: 4.0}})
    buckets = resample(hourly_df, catalog(spark, {1: "rope", 2: "eel"}), 7)
    expected = [
        (1, 0, 1),
        (1, 7, 2),
        (1, 14, None),
        (1, 21, None),
        (1, 28, 3),
        (2, 31, 4),
    ]
    assert collect_sorted_rows(buckets, "item_id", "datetime", "price") == expected


@pytest.mark.parametrize("n_hours", [1, 0, -6, 2.5, 6.0, "6", True, None])
def test_bucket_width_must_be_integer_greater_than_one(spark, n_hours):
    with pytest.raises(ValueError, match="bucket width"):
        resample(panel(spark, {}), catalog(spark, {}), n_hours)
