"""Tests that compare sketch estimates with exact results on the same data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quotemill.operators import sketches
from quotemill.plans import exploration
from tests.builders import prices, quote, collect_sorted_rows


@pytest.fixture(scope="module")
def quotes(market):
    prices_pdf = pd.read_parquet(f"{market}/hourly_prices.parquet").drop_duplicates()
    return prices_pdf.assign(day=prices_pdf.datetime.dt.date).sort_values("datetime")


def assert_rank_within(values, row, tolerance_pct):
    assert 100 * np.sum(values < row.estimate) <= (row.pct + tolerance_pct) * len(
        values
    )
    assert 100 * np.sum(values <= row.estimate) >= (row.pct - tolerance_pct) * len(
        values
    )


def test_daily_change_percentile_rank_error_is_within_half_a_point(
    spark, market, quotes
):
    price = (quotes.avg_high_price + quotes.avg_low_price) / 2
    prev_price = price.groupby(quotes.item_id).shift().replace(0, np.nan)
    changes_by_day = dict(
        list(((price - prev_price) / prev_price).dropna().groupby(quotes.day))
    )
    rows = exploration.approx_price_change_quantiles(spark, market).collect()
    assert len(rows) == 5 * len(changes_by_day)
    for row in rows:
        assert row.change_count == len(changes_by_day[row.utc_day])
        assert_rank_within(changes_by_day[row.utc_day], row, 0.5)


def test_traded_value_percentile_rank_error_is_within_a_tenth_of_a_point(
    spark, market, quotes
):
    values = (quotes.avg_high_price * quotes.high_price_volume).dropna()
    rows = sorted(exploration.approx_traded_value_quantiles(spark, market).collect())
    assert [(row.pct, row.value_count) for row in rows] == [
        (p, len(values)) for p in range(1, 100)
    ]
    assert np.all(np.diff([row.estimate for row in rows]) >= 0)
    for row in rows:
        assert_rank_within(values, row, 0.1)


def test_active_item_counts_are_within_five_percent(spark, market, quotes):
    rows = exploration.approx_active_items(spark, market).collect()
    assert {row.utc_day for row in rows} == set(quotes.day)
    daily_stats = quotes.groupby("day").agg(
        items=("item_id", set), hours=("datetime", "nunique")
    )
    for row in rows:
        assert row.stored_hours == daily_stats.hours[row.utc_day]
        window_starts = row.utc_day, row.utc_day - timedelta(days=6), date.min
        for estimate, window_start in zip(row[2:], window_starts, strict=True):
            exact = len(set().union(*daily_stats["items"][window_start : row.utc_day]))
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_skip_null_values(spark):
    prices_df = prices(
        spark, [quote(1, h, p, None) for h, p in enumerate([0, 4, 6, None, 9])]
    )
    quantiles = sketches.price_change_quantiles(prices_df, percents=[50])
    assert collect_sorted_rows(quantiles, "change_count", "estimate") == [(1, 0.5)]
    assert sketches.traded_value_quantiles(prices_df).isEmpty()


def test_weekly_window_spans_seven_calendar_days_including_empty_days(spark):
    prices_df = prices(
        spark, [quote(1, 0), quote(1, 23), quote(2, 6 * 24), quote(3, 7 * 24, None)]
    )
    counts = [
        row[1:]
        for row in collect_sorted_rows(sketches.estimate_active_items(prices_df))
    ]
    assert counts == [(2, 1, 1, 1), (1, 1, 2, 2), (1, 1, 2, 3)]
