"""Tests for the store jobs on a dataset small enough to verify by hand."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quotemill.operators.hours import hours_frame
from quotemill.plans import ingestion, steps, streams
from tests.builders import (
    at,
    catalog,
    epoch,
    mappings,
    page,
    prices,
    quote,
    collect_sorted_rows,
    snapshots,
)

# Hours up to 10 are eligible for ingestion at NOW, and hours up to 22 twelve hours later.
NOW = at(34)

RECORDS = """[
    {"id": 1, "name": "rope", "stackable": true, "tradeCap": 100, "tags": {"color": "red"}},
    {"id": 2, "stackable": "true", "tradeCap": 100.0},
    {"id": 3, "stackable": false, "tradeCap": 7}, {"id": 3, "tradecap": 8},
    {"id": 4, "tradeCap": 9223372036854775808}]"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    payloads = [
        (1, page({1: 30})),
        (3, page({})),
        (7, page({1: 5})),
        (11, page({2: 6})),
    ]
    tables = {
        "hourly_prices": prices(
            spark, [quote(1, 0, 10), quote(1, 0, 10), quote(2, 0, 20)]
        ),
        "item_catalog": catalog(spark, {1: "rope"}),
        "hour_blacklist": hours_frame(spark, [epoch(2)]),
        "snapshot_payloads": snapshots(spark, [*payloads, (23, page({1: 9}))]),
        "mapping_payloads": mappings(spark, [RECORDS]),
    }
    path = tmp_path_factory.mktemp("market")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_audit_counts_rows_quotes_hours_and_items(spark, folder):
    audit = ingestion.run_sql_store_audit(spark, folder).first().asDict()
    assert audit == {
        "utc_day": at(0).date(),
        "stored_rows": 3,
        "quote_count": 2,
        "stored_hours": 1,
        "item_count": 2,
        "unmapped_items": 1,
        "blacklisted_hours": 1,
    }


def test_only_inserted_rows_are_flagged_as_new(spark, folder):
    price_rows = collect_sorted_rows(
        ingestion.resume_update(spark, folder, now=NOW), "datetime", "is_new"
    )
    assert price_rows == [(0, False), (0, False), (1, True), (7, True)]
    blacklist_df = ingestion.blacklist_empty_hours(spark, folder, now=NOW)
    assert collect_sorted_rows(blacklist_df, "datetime", "is_new") == [
        (2, False),
        (3, True),
    ]


def test_refresh_reports_upsert_outcome_per_bucket(spark, folder):
    buckets = ingestion.refresh_resampled_prices(spark, folder, now=NOW)
    assert collect_sorted_rows(buckets, "item_id", "datetime", "price", "outcome") == [
        (1, 0, 20, "updated"),
        (1, 6, 5, "inserted"),
        (2, 0, 20, "kept"),
    ]


def test_deferred_hour_is_ingested_on_second_run(spark, folder):
    ingested_rows = collect_sorted_rows(
        streams.stream_ingest(spark, folder, now=NOW), "datetime", "run_number"
    )
    assert ingested_rows == [(1, 1), (7, 1), (11, 2)]


def test_store_jobs_accept_existing_store_as_data_dir(spark, folder, tmp_path):
    store_dir = f"{tmp_path}/store"
    ingestion.build_store(spark, folder, store_dir, now=NOW)
    ingestion.incremental_update(spark, folder, store_dir, now=at(60))
    prices(spark, [quote(1, 0)]).write.parquet(f"{store_dir}/hourly_prices.parquet")

    assert steps.scan_prices(spark, store_dir).count() == 4
    assert collect_sorted_rows(
        ingestion.run_sql_store_audit(spark, store_dir), "stored_rows"
    ) == [(4,)]
    assert ingestion.compact_store(spark, store_dir).count() == 4
    assert ingestion.compact_store(spark, store_dir, f"{tmp_path}/copy").count() == 4


def test_all_item_record_fields_are_stored(spark, folder, tmp_path):
    items_df = ingestion.store_item_records(spark, folder, str(tmp_path), NOW)
    assert collect_sorted_rows(
        items_df, "id", "stackable", "trade_cap", "quote_count"
    ) == [
        (1, True, 100, 2),
        *[(item_id, None, None, 0) for item_id in (2, 3, 4)],
    ]
    color_query = "SELECT variant_get(record['tags'], '$.color', 'string') c FROM items WHERE id = 1"
    ingestion.upsert_item_catalog(spark, folder, f"{tmp_path}/adopted")
    for store_dir in (str(tmp_path), f"{tmp_path}/adopted"):
        assert collect_sorted_rows(
            ingestion.run_sql_store_audit(spark, store_dir, statement=color_query)
        ) == [("red",)]


def test_now_defaults_to_system_clock(spark, folder, monkeypatch):
    monkeypatch.delenv("QUOTEMILL_NOW")
    latest_epoch = (
        ingestion.pending_hours(spark, folder).agg(F.max("hour_epoch")).first()[0]
    )
    age = datetime.now(UTC) - datetime.fromtimestamp(latest_epoch, UTC)
    assert timedelta(hours=24) <= age < timedelta(hours=26)
