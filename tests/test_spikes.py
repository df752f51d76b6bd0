"""Tests for scoring and removing price spikes."""

import pytest

from quotemill.operators import spikes
from tests.builders import panel, collect_sorted_rows


def make_flat_series(length, overrides):
    return [overrides.get(hour, 100.0) for hour in range(length)]


def get_removed_keys(before_df, after_df):
    return collect_sorted_rows(before_df.exceptAll(after_df), "item_id", "datetime")


def test_price_change_spans_gaps_and_is_zero_when_either_price_is_null(spark):
    hourly_df = panel(spark, {1: {0: 5.0, 9: 8.0, 10: None, 11: 20.0}, 2: [50.0]})
    changes = spikes.price_change(hourly_df)
    assert [change for *_, change in collect_sorted_rows(changes)] == [0, 3, 0, 0, 0]


def test_removes_upward_spikes_and_rebounds_but_keeps_price_drops(spark):
    series = {
        1: make_flat_series(30, {15: 200.0}),
        2: make_flat_series(30, {15: 50.0}),
        3: make_flat_series(30, {}),
        4: [None] * 30,
        5: [7.0],
    }
    hourly_df = panel(spark, series)
    assert get_removed_keys(hourly_df, spikes.remove_outliers(hourly_df)) == [
        (1, 15),
        (2, 16),
    ]


def test_anomaly_flags_are_never_null_and_use_population_stddev(spark):
    hourly_df = panel(spark, {1: make_flat_series(30, {15: 200.0}), 2: [1.0, 1.0]})
    flagged_df = spikes.flag_anomalies(hourly_df, threshold=3)
    assert collect_sorted_rows(flagged_df.where("anomalous = 1"), "zscore") == [
        (pytest.approx(15**0.5),)
    ]
    assert (
        collect_sorted_rows(flagged_df.where("item_id = 2"), "zscore", "anomalous")
        == [(None, 0)] * 2
    )
    assert spikes.flag_anomalies(hourly_df).where("anomalous = 1").isEmpty()


def test_zscore_equal_to_threshold_is_not_an_outlier(spark):
    hourly_df = panel(
        spark, {step: [100.0] * 5 + [100.0 + step / 2] * 5 for step in range(1, 200)}
    )
    scores = spikes.price_change_zscore(hourly_df).where("price_change > 0")
    assert set(collect_sorted_rows(scores, "zscore")) == {(3,)}
    assert not get_removed_keys(hourly_df, spikes.remove_outliers(hourly_df))


def test_iterative_removal_detects_masked_outliers(spark):
    overrides = {
        10: 90_000.0,
        20: 900.0,
        21: 90_000.0,
        29: None,
        30: 5_000.0,
        31: None,
        40: 105.0,
    }
    hourly_df = panel(
        spark, {1: make_flat_series(80, overrides), 2: make_flat_series(80, {})}
    )
    remaining_df, removed_df = spikes.remove_outliers_iteratively(hourly_df)
    assert collect_sorted_rows(removed_df, "round_number", "datetime") == [
        (1, 10),
        (1, 21),
        (2, 20),
        (3, 40),
    ]

    expected = hourly_df
    for _ in range(4):
        expected = spikes.remove_outliers(expected)
    assert collect_sorted_rows(remaining_df) == collect_sorted_rows(expected)
    assert (
        spikes.remove_outliers_iteratively(hourly_df, max_passes=2).removed.count() == 3
    )
