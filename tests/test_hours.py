"""Tests for the hourly calendar and the hours pending ingestion."""

from quotemill.operators import hours
from tests.builders import at, epoch, prices, quote, collect_sorted_rows


def test_calendar_ends_one_day_before_current_hour(spark):
    expected = [(hour, epoch(hour)) for hour in range(4)]
    assert (
        collect_sorted_rows(hours.hourly_calendar(spark, "2022-01-02 03:30"))
        == expected
    )
    assert (
        collect_sorted_rows(
            hours.hourly_calendar(spark, "2022-01-02 05:59+02:00", at(2))
        )
        == expected[2:]
    )
    assert hours.hourly_calendar(spark, "2022-01-01 23:59").isEmpty()


def test_pending_hours_are_neither_stored_nor_blacklisted(spark):
    calendar_df = hours.hourly_calendar(spark, at(29))
    stored_df = prices(
        spark, [quote(1, 0), quote(1, 0), quote(2, 1, None), quote(1, 4), quote(1, 90)]
    )
    blacklist_df = hours.hours_frame(spark, [epoch(2), epoch(2), epoch(-1)])
    assert collect_sorted_rows(
        hours.missing_hours(calendar_df, stored_df), "datetime"
    ) == [(2,), (3,), (5,)]
    assert collect_sorted_rows(
        hours.pending_hours(calendar_df, stored_df, blacklist_df), "datetime"
    ) == [(3,), (5,)]
    ledger_df = hours.hour_ledger(calendar_df, stored_df, blacklist_df).drop(
        "hour_epoch"
    )
    expected = [
        (0, "stored", 2),
        (1, "stored", 1),
        (2, "blacklisted", 0),
        (3, "pending", 0),
    ]
    assert collect_sorted_rows(ledger_df)[:4] == expected


def test_timeline_indexes_observed_hours(spark):
    stored_df = prices(spark, [quote(1, 9), quote(2, 9), quote(1, 2)])
    assert collect_sorted_rows(hours.timeline(stored_df)) == [(0, 2, 2), (1, 9, 2)]
    assert collect_sorted_rows(hours.period_count(stored_df)) == [(2,)]
