"""Creating a store and catching it up. The failed fetches are made up for the test."""

from itertools import islice

import pytest

from quotemill.operators import ingest
from quotemill.operators.hours import hours_frame
from quotemill.sources.inputs import Inputs
from quotemill.sources.store import PriceStore
from tests.builders import (
    at,
    epoch,
    get_file_mtimes,
    mappings,
    page,
    prices,
    quote,
    collect_sorted_rows,
    snapshots,
)
from tests.failures import dying_before_publishing

# Hours up to and including 30 are eligible for ingestion.
NOW = at(54.5)

FETCHES = [
    (0, page({1: 1, 2: 2})),
    (1, page({1: 1})),
    (2, page({1: 21})),
    (2, page({1: 99, 2: 22})),
    (3, page({1: None})),
    (4, '{"error":"busy"}'),
    (5, None),
    (5, page({1: 51})),
    (30, page({1: 301})),
    (31, page({1: 311})),
    (-1, page({1: 1})),
]
EXPECTED_LOADED_QUOTES = [(1, 2, 21), (1, 5, 51), (1, 30, 301), (2, 2, 22)]


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with hour 0 loaded and hour 1 blacklisted."""
    store = PriceStore(spark, str(tmp_path))
    store.prices.append(prices(spark, [quote(1, 0)]))
    store.blacklist.append(hours_frame(spark, [epoch(1)]))
    return store


def content(df):
    return collect_sorted_rows(df, "item_id", "datetime", "avg_low_price")


def assert_caught_up(store):
    assert content(store.prices.read()) == [(1, 0, 100), *EXPECTED_LOADED_QUOTES]
    assert collect_sorted_rows(store.blacklist.read()) == [(1, epoch(1)), (3, epoch(3))]
    rejected = collect_sorted_rows(
        store.quarantine.read(), "snapshot_id", "status", "payload"
    )
    assert rejected == [(5, "no_data", '{"error":"busy"}'), (6, "blank", None)]


def test_update_loads_pending_hours_and_rerun_writes_nothing(spark, store, tmp_path):
    assert (
        content(ingest.incremental_update(store, snapshots(spark, FETCHES), NOW))
        == EXPECTED_LOADED_QUOTES
    )
    assert_caught_up(store)
    mtimes_before = get_file_mtimes(tmp_path)
    late_fetches = [(2, page({3: 23})), (3, page({1: 31}))]
    assert ingest.incremental_update(
        store, snapshots(spark, FETCHES + late_fetches), NOW
    ).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_hour_is_loaded_after_successful_fetch(spark, store):
    ingest.incremental_update(store, snapshots(spark, [(4, "")]), NOW)
    inserted_df = ingest.incremental_update(
        store, snapshots(spark, [(4, ""), (4, page({1: 41}))]), NOW
    )
    assert content(inserted_df) == [(1, 4, 41)]


@pytest.mark.parametrize("finished_writes", [1, 3])
def test_interrupted_update_resumes_on_next_run(spark, store, finished_writes):
    steps = ingest.backfill_pending_hours(
        store, snapshots(spark, FETCHES), NOW, writes=3
    )
    assert len(list(islice(steps, finished_writes))) == finished_writes
    ingest.incremental_update(
        PriceStore(spark, store.path), snapshots(spark, FETCHES), NOW
    )
    assert_caught_up(store)


def test_uncommitted_hour_does_not_count_as_stored(spark, store):
    with dying_before_publishing("prices"):
        ingest.incremental_update(store, snapshots(spark, FETCHES), NOW)
    assert content(store.prices.read()) == [(1, 0, 100)]
    ingest.incremental_update(store, snapshots(spark, FETCHES), NOW)
    assert_caught_up(store)


def test_subsequent_updates_do_not_rescan_history(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path / "data"))
    prices(spark, [quote(1, 0)]).write.parquet(inputs.path("hourly_prices"))
    store = inputs.as_store(str(tmp_path / "store"))
    ingest.incremental_update(store, snapshots(spark, [(2, page({1: 21}))]), NOW)
    # Corrupt the historical data files so that any further scan of them fails.
    for part_file in (tmp_path / "data").rglob("part-*"):
        part_file.write_text("made up for the test")

    snapshots_df = snapshots(spark, [(hour, page({1: 9})) for hour in (0, 2, 3)])
    with dying_before_publishing("stored_hours"):
        ingest.incremental_update(store, snapshots_df, NOW)
    assert ingest.incremental_update(store, snapshots_df, NOW).isEmpty()
    assert content(store.prices.written_after(1)) == [(1, 2, 21), (1, 3, 9)]


def test_store_requires_prices_but_not_blacklist(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path / "data"))
    with pytest.raises(FileNotFoundError, match="hourly_prices"):
        inputs.as_store(str(tmp_path / "store"))
    prices(spark, [quote(1, 0)]).write.parquet(inputs.path("hourly_prices"))
    store = inputs.as_store(str(tmp_path / "store"))
    ingest.incremental_update(
        store, snapshots(spark, [(0, page({})), (3, page({}))]), NOW
    )
    assert collect_sorted_rows(store.blacklist.read(), "datetime") == [(3,)]


def test_bootstrap_loads_two_hours_and_catalog_with_empty_blacklist(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    mappings_df = mappings(spark, ['[{"id":1,"name":"rope"}]'])
    snapshots_df = snapshots(
        spark, [(0, page({1: 5})), (1, page({})), (2, page({1: 6}))]
    )
    ingest.bootstrap_store(store, snapshots_df, mappings_df)
    assert content(store.prices.read()) == [(1, 0, 5)]
    assert store.blacklist.exists() and store.blacklist.read().isEmpty()
    query = "SELECT name FROM prices JOIN items ON id = item_id AND id = :id"
    names_df = store.run_sql(query, {"id": 1})
    assert collect_sorted_rows(names_df) == [("rope",)]

    mtimes_before = get_file_mtimes(tmp_path)
    ingest.bootstrap_store(store, snapshots(spark, FETCHES), mappings_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
