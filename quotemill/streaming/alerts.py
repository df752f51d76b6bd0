"""Emit alerts when an incoming price spikes relative to the item's historical price changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, max_by, when

from quotemill.functions.arrays import create_local_df
from quotemill.functions.measures import mid_price
from quotemill.operators import spikes
from quotemill.schemas import DOUBLE, LONG, TIMESTAMP, record
from quotemill.session import materialize
from quotemill.sources.payloads import (
    get_first_fetched_quotes,
    explode_snapshot_entries,
)
from quotemill.sources.table import Table
from quotemill.streaming.landing import process_available_batches

_ALERT_STATE_SCHEMA = record(
    item_id=LONG,
    moments=spikes.MOMENTS_SCHEMA,
    newest_time=TIMESTAMP,
    newest_price=DOUBLE,
)
_ALERTS_SCHEMA = record(
    item_id=LONG, datetime=TIMESTAMP, price=DOUBLE, price_change=DOUBLE, zscore=DOUBLE
)


class SpikeAlerts:
    """Scores each newer quote of a monitored item against fixed historical statistics.

    The state table has one row per monitored item. Each batch's alerts are committed before the
    state is updated and are tagged with the state version, so retries do not duplicate them.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        threshold: float = spikes.SPIKE_THRESHOLD,
    ) -> None:
        self.threshold = threshold
        self.checkpoint = f"{job_dir}/checkpoint"
        self.watched = Table(spark, f"{job_dir}/watched_items", _ALERT_STATE_SCHEMA)
        self.alerts = Table(spark, f"{job_dir}/alerts", _ALERTS_SCHEMA)
        self.last_batch = Table(
            spark, f"{job_dir}/last_batch", record(first=LONG, last=LONG)
        )

    def watch(self, panel_df: DataFrame) -> None:
        """Initialize the state table from an hourly panel, unless it already exists.

        Items whose price changes have zero variance are excluded.
        """
        if self.watched.exists():
            return
        price_timestamp = when(col("price").isNotNull(), col("datetime"))
        changes_by_item = spikes.price_change(panel_df).groupBy("item_id")
        stats_df = changes_by_item.agg(
            spikes.change_moments().alias("moments"),
            F.max(price_timestamp).alias("newest_time"),
            max_by("price", price_timestamp).alias("newest_price"),
        )
        self.watched.overwrite(stats_df.where(col("moments.squares") > 0))

    def run(self, snapshots_df: DataFrame) -> None:
        """Score all available snapshots. Fails if a batch arrives out of ``snapshot_id`` order."""
        process_available_batches(snapshots_df, self._raise_alerts, self.checkpoint)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()

    def _check_order(self, batch_df: DataFrame) -> None:
        """Require the batch to follow or retry the previous one, as alerts cannot be retracted."""
        id_range = tuple(
            batch_df.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        )
        previous_range = self.last_batch.read().first()
        if id_range[0] is None or id_range == previous_range:
            return
        if previous_range and id_range[0] <= previous_range.last:
            raise ValueError(
                f"Snapshot {id_range[0]} arrived after snapshot {previous_range.last}"
            )
        self.last_batch.overwrite(
            create_local_df(batch_df.sparkSession, self.last_batch.schema, [id_range])
        )

    def _raise_alerts(self, batch_df: DataFrame) -> None:
        self._check_order(batch_df)
        quotes_df = get_first_fetched_quotes(explode_snapshot_entries(batch_df))
        scored_df = materialize(_score_in_order_quotes(quotes_df, self.watched.read()))
        alerts_df = scored_df.where(spikes.is_spike(self.threshold))
        state_version = self.watched.version().number
        if self.alerts.version().progress < state_version and not alerts_df.isEmpty():
            self.alerts.append(alerts_df.hint("rebalance"), progress=state_version)
        latest_df = scored_df.where("is_newest").withColumns(
            {"newest_time": col("datetime"), "newest_price": col("price")}
        )
        self.watched.upsert(latest_df, ["item_id"])


def _score_in_order_quotes(quotes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compute z-scores for quotes that were their item's latest on arrival, dropping late data."""
    arrival_window = Window.partitionBy("item_id").orderBy("snapshot_id")
    price_change = col("price") - coalesce(
        lag("price").over(arrival_window), "newest_price"
    )
    return (
        quotes_df.withColumn("price", mid_price())
        .join(state_df, "item_id")
        .where(col("datetime") > col("newest_time"))
        .withColumn("latest_so_far", F.max("datetime").over(arrival_window))
        .where(col("datetime") == col("latest_so_far"))
        .withColumn("price_change", price_change)
        .withColumn("is_newest", lead("datetime").over(arrival_window).isNull())
        .withColumn("zscore", spikes.zscore_from_moments(col("moments")))
    )
