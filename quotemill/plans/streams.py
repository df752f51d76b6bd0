"""Streaming jobs that incrementally update tables from the inputs in a data directory.

Each job resumes from its checkpoint in ``workdir``, processes new data in micro-batches of
``batch_bytes``, and stops, like a scheduled run. Jobs that depend on fetch order first stage the
snapshots in a landing directory in that order. The other jobs read their source in place.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.functions.clock import TimeLike, as_utc, current_time
from quotemill.operators.backtest import Folds, forecast_next_steps
from quotemill.operators.rollup import PriceRollup
from quotemill.operators.screen import attach_names, build_screened_panel
from quotemill.plans.cleaning import preprocess_panel
from quotemill.schemas import PRICES_SCHEMA, SNAPSHOT_PAYLOADS_SCHEMA
from quotemill.session import resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.streaming.alerts import SpikeAlerts
from quotemill.streaming.ingest import StreamIngest
from quotemill.streaming.landing import (
    BATCH_BYTES,
    read_parquet_stream,
    replay_as_stream,
)
from quotemill.streaming.latest import LatestQuoteTable
from quotemill.streaming.liquidity import LiquidityMonitor
from quotemill.streaming.resample import maintain_rollup
from quotemill.streaming.scoring import ForecastScores


def _replay_ordered_snapshots(
    inputs: Inputs, job_dir: str, batch_bytes: int
) -> DataFrame:
    return replay_as_stream(
        inputs.snapshots(), "snapshot_id", f"{job_dir}/landing", batch_bytes
    )


def _read_snapshot_stream(inputs: Inputs, batch_bytes: int) -> DataFrame:
    return read_parquet_stream(
        inputs.spark,
        inputs.path("snapshot_payloads"),
        SNAPSHOT_PAYLOADS_SCHEMA,
        batch_bytes,
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    now: TimeLike | None = None,
    restart_after_hours: int = 12,
) -> DataFrame:
    """Stream snapshots into the store, then rerun as of a later time to load deferred ones."""
    inputs = Inputs(spark, data_dir)
    now = as_utc(now or current_time())
    store = inputs.as_store(workdir)
    job_dir = f"{store.path}/stream_ingest"
    run_dfs = []
    snapshots_df = _replay_ordered_snapshots(inputs, job_dir, batch_bytes)
    for run_number, run_time in enumerate(
        [now, now + timedelta(hours=restart_after_hours)], 1
    ):
        start_version = store.prices.version().number
        StreamIngest(store, job_dir).run(snapshots_df, run_time)
        run_dfs.append(
            store.prices.written_after(start_version).withColumn(
                "run_number", lit(run_number)
            )
        )
    return DataFrame.union(*run_dfs)


def stream_resample(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    n_hours: int = 6,
) -> DataFrame:
    """Stream quotes into a rollup of price, margin and volume per item and time bucket."""
    inputs = Inputs(spark, data_dir)
    rollup = PriceRollup(
        spark, f"{resolve_workdir(spark, workdir)}/stream_resample", n_hours
    )
    if inputs.has_store():
        # A store's directories also contain superseded files, so read changes by table version.
        rollup.follow(inputs.as_store().prices)
    else:
        maintain_rollup(
            read_parquet_stream(
                spark, inputs.path("hourly_prices"), PRICES_SCHEMA, batch_bytes
            ),
            rollup,
        )
    return rollup.read()


def stream_item_liquidity(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream snapshots through the liquidity screen to track which items enter or leave it."""
    inputs = Inputs(spark, data_dir)
    job_dir = f"{resolve_workdir(spark, workdir)}/item_liquidity"
    monitor = LiquidityMonitor(spark, job_dir)
    monitor.start_from(inputs.path("hourly_prices"))
    monitor.run(_replay_ordered_snapshots(inputs, job_dir, batch_bytes))
    return monitor.read()


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream snapshots into a table of the latest quote for each item."""
    inputs = Inputs(spark, data_dir)
    latest_quotes = LatestQuoteTable(
        spark, f"{resolve_workdir(spark, workdir)}/latest_quotes"
    )
    latest_quotes.run(_read_snapshot_stream(inputs, batch_bytes))
    return attach_names(latest_quotes.read(), inputs.catalog())


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score streamed snapshots against the screened items' statistics and return spike alerts."""
    inputs = Inputs(spark, data_dir)
    job_dir = f"{resolve_workdir(spark, workdir)}/spike_alerts"
    alerts = SpikeAlerts(spark, job_dir)
    if not alerts.watched.exists():
        alerts.watch(build_screened_panel(inputs.prices()))
    alerts.run(_replay_ordered_snapshots(inputs, job_dir, batch_bytes))
    return attach_names(alerts.read(), inputs.catalog())


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    n_hours: int = 6,
) -> DataFrame:
    """Evaluate the baseline's next forecasts against streamed snapshots and return the errors."""
    scores = ForecastScores(
        spark, f"{resolve_workdir(spark, workdir)}/forecast_error", n_hours
    )
    if not scores.forecasts.exists():
        folds = Folds(preprocess_panel(spark, data_dir, n_hours))
        scores.track(forecast_next_steps(folds, n_hours))
    scores.run(_read_snapshot_stream(Inputs(spark, data_dir), batch_bytes))
    return scores.read()
