"""Typing an old store's export. The unreadable ids and times are made up for the test."""

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.sources.legacy import normalize_types
from tests.builders import collect_sorted_rows

HOUR = "2022-01-01 05:00:00"


def export(spark, keys):
    rows = [
        (row_id, 0, item, timestamp, 1.0, None, 2.0, 3)
        for row_id, (item, timestamp) in enumerate(keys)
    ]
    return create_local_df(spark, schemas.LEGACY_PRICES_SCHEMA, rows)


def test_casts_valid_rows_and_keeps_duplicates(spark):
    keys = [
        ("7", HOUR),
        (" 007 ", f" {HOUR}.000000  "),
        ("9" * 18, "2022-01-02 23:00:00"),
    ]
    accepted_df, rejected_df = normalize_types(export(spark, keys))
    assert collect_sorted_rows(accepted_df) == [
        (0, 7, 5, 1.0, None, 2.0, 3),
        (1, 7, 5, 1.0, None, 2.0, 3),
        (2, 10**18 - 1, 47, 1.0, None, 2.0, 3),
    ]
    assert rejected_df.isEmpty()


def test_rejects_invalid_rows_with_reason(spark):
    invalid_ids = ["", "n/a", "7x", "+7", "7.0", "7\n", "\t7", "9" * 19, "\u0667"]
    invalid_timestamps = [
        "2022-02-29 05:00:00",
        "2022-13-01 05:00:00",
        "0000-01-01 05:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01 05:30:00",
        "2022-01-01T05:00:00",
        "2022-1-1 05:00:00",
        "2022-01-01 0",
        f"{HOUR}.000",
        f"{HOUR}\n",
    ]
    expected = {
        (None, HOUR): "missing_item_id",
        ("7", None): "missing_datetime",
        **{(item, HOUR): "unreadable_item_id" for item in invalid_ids},
        **{("7", timestamp): "unreadable_datetime" for timestamp in invalid_timestamps},
    }
    accepted_df, rejected_df = normalize_types(export(spark, expected))
    assert accepted_df.isEmpty()
    assert {
        (row.item_id, row.datetime): row.reason for row in rejected_df.collect()
    } == expected
