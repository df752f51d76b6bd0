"""Tests for the streaming jobs with incremental input and failures injected between writes."""

from functools import partial

import pytest

from quotemill import schemas
from quotemill.operators.hours import hours_frame
from quotemill.operators.rollup import PriceRollup
from quotemill.sources.store import PriceStore
from quotemill.streaming.alerts import SpikeAlerts
from quotemill.streaming.ingest import StreamIngest
from quotemill.streaming.landing import (
    process_available_batches,
    read_parquet_stream,
    replay_as_stream,
)
from quotemill.streaming.latest import LatestQuoteTable
from quotemill.streaming.liquidity import LiquidityMonitor
from quotemill.streaming.resample import maintain_rollup
from quotemill.streaming.scoring import ForecastScores
from tests.builders import (
    at,
    epoch,
    make_df,
    page,
    panel,
    prices,
    quote,
    collect_sorted_rows,
    snapshots,
)
from tests.failures import dying_before_publishing


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends snapshots to the landing directory and returns its stream.

    Snapshot IDs continue sequentially across calls.
    """
    landing_dir = str(tmp_path / "landing")
    written_payloads = []

    def append_snapshots(*payloads):
        snapshots(spark, payloads, len(written_payloads)).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        written_payloads.extend(payloads)
        return read_parquet_stream(spark, landing_dir, schemas.SNAPSHOT_PAYLOADS_SCHEMA)

    return append_snapshots


def test_replay_delivers_rows_exactly_once_and_in_order(spark, folder):
    batches = []
    for row_count in (0, 30, 30, 50):
        stream = replay_as_stream(
            spark.range(row_count).repartition(4),
            "id",
            f"{folder}/landing",
            batch_bytes=1,
        )
        process_available_batches(
            stream,
            lambda batch: batches.append(collect_sorted_rows(batch)),
            f"{folder}/checkpoint",
        )
    assert len(batches) == 8
    assert [row for batch in batches for row in batch] == [
        (row_id,) for row_id in range(50)
    ]


@pytest.fixture
def out_of_order(spark, tmp_path):
    """Stream two snapshots of the same quote in separate micro-batches, newest first."""
    for snapshot_id, quotes in ((9, {1: 90, 2: 20}), (3, {1: 30})):
        snapshot_df = snapshots(spark, [(8, page(quotes))], snapshot_id)
        snapshot_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    return read_parquet_stream(
        spark, f"{tmp_path}/landing", schemas.SNAPSHOT_PAYLOADS_SCHEMA, batch_bytes=1
    )


def test_earliest_snapshot_takes_precedence_despite_late_arrival(
    spark, folder, out_of_order
):
    store = PriceStore(spark, folder)
    StreamIngest(store, f"{folder}/stream").run(out_of_order, now=at(40))
    assert collect_sorted_rows(store.prices.read(), "item_id", "avg_low_price") == [
        (1, 30),
        (2, 20),
    ]

    prices(spark, [quote(1, 0, 70, 1)]).write.parquet(f"{folder}/export")
    monitor = LiquidityMonitor(spark, f"{folder}/monitor", min_traded=60)
    monitor.start_from(f"{folder}/export")
    monitor.run(out_of_order)
    assert collect_sorted_rows(monitor.read()) == [
        (1, 2, 50, False, True),
        (2, 1, 20, False, False),
    ]


def test_alerts_reject_out_of_order_batch(spark, folder, out_of_order):
    alerts = SpikeAlerts(spark, folder)
    alerts.watch(panel(spark, {1: [10.0, 12.0]}))
    with pytest.raises(Exception, match="Snapshot 3 arrived after snapshot 9"):
        alerts.run(out_of_order)


def test_ingest_accepts_late_quotes_for_open_hours_and_loads_deferred_hours(
    spark, folder, deliver
):
    store = PriceStore(spark, folder)
    store.prices.append(prices(spark, [quote(1, 0)]))
    store.blacklist.append(hours_frame(spark, [epoch(1)]))
    run_ingest = partial(StreamIngest(store, f"{folder}/stream").run, now=at(34))

    closed_hour_payloads = [(0, page({2: 1})), (1, page({2: 1}))]
    run_ingest(
        deliver(
            *closed_hour_payloads,
            (2, page({1: 21})),
            (3, page({})),
            (4, page({})),
            (11, page({1: 111})),
        )
    )
    assert collect_sorted_rows(store.blacklist.read(), "datetime") == [(1,), (3,), (4,)]

    late_payloads = [
        (2, page({1: 99, 2: 22})),
        (3, page({1: 31})),
        (11, page({1: 99})),
        (30, page({1: 1})),
    ]
    stream = deliver(*late_payloads, (5, None))
    with dying_before_publishing("blacklist"):
        run_ingest(stream)
    run_ingest(deliver((2, page({}))), now=at(46))

    stored_rows = collect_sorted_rows(
        store.prices.read(), "item_id", "datetime", "avg_low_price"
    )
    assert stored_rows == [
        (1, 0, 100),
        (1, 2, 21),
        (1, 3, 31),
        (1, 11, 111),
        (2, 2, 22),
    ]
    assert collect_sorted_rows(store.blacklist.read(), "datetime") == [(1,), (4,)]
    assert collect_sorted_rows(store.quarantine.read(), "hour_epoch", "status") == [
        (epoch(5), "blank")
    ]
    deferred_df = StreamIngest(store, f"{folder}/stream").waiting.read()
    assert collect_sorted_rows(deferred_df, "hour_epoch") == [(epoch(30),)]


def test_resampling_includes_late_rows_and_ignores_duplicates(spark, folder):
    landing_dir = f"{folder}/landing"
    rollup = PriceRollup(spark, folder)
    duplicate_quote = quote(1, 0, 10, 1)
    for rows in (
        [duplicate_quote, quote(1, 5000, 7, 1)],
        [duplicate_quote, quote(1, 1, 30, 1)],
    ):
        prices(spark, rows).coalesce(1).write.mode("append").parquet(landing_dir)
    stream = read_parquet_stream(
        spark, landing_dir, schemas.PRICES_SCHEMA, batch_bytes=1
    )
    with dying_before_publishing("prices_6h"):
        maintain_rollup(stream, rollup)
    maintain_rollup(stream, rollup)
    assert collect_sorted_rows(rollup.read()) == [
        (1, 0, 20, 0, 4, 2),
        (1, 4998, 7, 0, 2, 1),
    ]


def test_monitor_tracks_liquidity_status_changes(spark, folder, deliver):
    initial_quotes = [
        quote(1, 0, 12, 1),
        quote(1, 0, 12, 1),
        quote(2, 0, 8, 1),
        quote(3, 0, None),
    ]
    prices(spark, initial_quotes).write.parquet(f"{folder}/export")
    monitor = LiquidityMonitor(spark, folder, min_traded=10)
    monitor.start_from(f"{folder}/export")
    with dying_before_publishing("totals"):
        monitor.run(deliver((0, page({3: 50})), (1, page({1: 2, 2: 20}))))
    monitor.start_from(f"{folder}/export")
    monitor.run(deliver((1, page({1: 900, 4: 11}))))
    assert collect_sorted_rows(monitor.read()) == [
        (1, 2, 7, False, True),
        (2, 2, 14, True, False),
        (3, 1, None, False, False),
        (4, 1, 11, True, False),
    ]


def test_latest_quote_table_keeps_first_snapshot_of_latest_hour(spark, folder, deliver):
    LatestQuoteTable(spark, folder).run(
        deliver((5, page({1: 10, 2: 20, 3: 30})), (5, page({1: 99})))
    )
    stream = deliver(
        (4, page({1: 99})), (5, page({2: 99})), (6, page({1: None, 3: 31}))
    )
    with dying_before_publishing("board"):
        LatestQuoteTable(spark, folder).run(stream)
    LatestQuoteTable(spark, folder).run(stream)
    latest_quotes = collect_sorted_rows(
        LatestQuoteTable(spark, folder).read(), "item_id", "datetime", "price"
    )
    assert latest_quotes == [(1, 5, 10), (2, 5, 20), (3, 6, 31)]


def test_alerts_follow_arrival_order_and_are_emitted_exactly_once(
    spark, folder, deliver
):
    alerts = SpikeAlerts(spark, folder)
    alerts.watch(
        panel(
            spark, {1: [10.0, 12.0, 10.0, 10.0, 10.0, 10.0, 10.0, None], 2: [5.0] * 8}
        )
    )
    first_batch = [
        (6, page({1: 90})),
        (7, page({1: 14, 2: 90})),
        (9, page({1: 17})),
        (8, page({1: 90})),
    ]
    with dying_before_publishing("watched_items"):
        alerts.run(deliver(*first_batch))
    alerts.run(deliver((9, page({1: 90})), (10, page({1: 27})), (11, page({1: 1}))))
    expected = [(1, 7, 14, 4, pytest.approx(4)), (1, 10, 27, 10, pytest.approx(10))]
    assert collect_sorted_rows(alerts.read()) == expected


def test_forecast_scores_include_late_quotes_and_ignore_duplicates(
    spark, folder, deliver
):
    schema = "item_id long, step int, datetime timestamp, predicted double"
    scores = ForecastScores(spark, folder)
    forecasts = [(1, 0, at(6), 15.0), (1, 1, at(12), 15.0), (2, 0, at(6), None)]
    scores.track(make_df(spark, schema, forecasts))
    scores.run(
        deliver((5, page({1: 99})), (11, page({1: 10, 2: 10})), (18, page({1: 99})))
    )
    assert collect_sorted_rows(scores.read()) == [(1, 0, 6, 15, 10, 1, 0.5)]
    scores.run(deliver((11, page({1: 99})), (6, page({1: 30}))))
    assert collect_sorted_rows(scores.read()) == [(1, 0, 6, 15, 20, 2, 0.25)]
