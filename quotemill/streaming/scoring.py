"""Score published forecasts against actual prices as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    lit,
    min_by,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)

from quotemill.functions import clock
from quotemill.functions.measures import mid_price, relative_error
from quotemill.operators.hours import collect_hours
from quotemill.schemas import DOUBLE, INT, LONG, QUOTE_KEY, TIMESTAMP, record
from quotemill.session import materialize
from quotemill.sources.payloads import drop_incomplete_quotes, explode_snapshot_entries
from quotemill.sources.table import Table
from quotemill.streaming.landing import process_available_batches

_FORECASTS_SCHEMA = record(item_id=LONG, step=INT, datetime=TIMESTAMP, predicted=DOUBLE)
_SCORES_SCHEMA = record(
    _FORECASTS_SCHEMA, actual=DOUBLE, quote_count=LONG, relative_error=DOUBLE
)


class ForecastScores:
    """Track the error of each forecast that has at least one observed quote.

    Streaming state holds one price per item and forecast hour, so duplicate quotes add no state.
    Payloads for other hours are filtered out before parsing.
    """

    def __init__(self, spark: SparkSession, base_dir: str, n_hours: int = 6) -> None:
        clock.check_divides_day(n_hours)
        self.n_hours = n_hours
        self.checkpoint = f"{base_dir}/checkpoint"
        self.forecasts = Table(spark, f"{base_dir}/forecasts", _FORECASTS_SCHEMA)
        self.scores = Table(spark, f"{base_dir}/scores", _SCORES_SCHEMA)

    def track(self, forecasts: DataFrame) -> None:
        """Save the forecasts to score. No-op if forecasts have already been saved."""
        if not self.forecasts.exists():
            self.forecasts.overwrite(forecasts.dropna(subset=["predicted"]))

    def run(self, snapshots: DataFrame) -> None:
        """Update the scores from new snapshots, using the earliest fetch of each hour."""
        bucket = clock.bucket_start(timestamp_seconds("hour_epoch"), self.n_hours)
        relevant_snapshots = snapshots.where(
            unix_seconds(bucket).isin(collect_hours(self.forecasts.read()))
        )
        hour_offset = clock.hour_in_bucket("datetime", self.n_hours)
        first_prices = [
            min_by(mid_price(), when(hour_offset == offset, col("snapshot_id")))
            for offset in range(self.n_hours)
        ]
        bucket_prices = (
            drop_incomplete_quotes(explode_snapshot_entries(relevant_snapshots))
            .groupBy("item_id", bucket.alias("datetime"))
            .agg(array_compact(array(*first_prices)).alias("prices"))
        )
        process_available_batches(bucket_prices, self._score, self.checkpoint)

    def read(self) -> DataFrame:
        """Return the scores computed so far."""
        return self.scores.read()

    def _score(self, batch_df: DataFrame) -> None:
        price_sum = aggregate("prices", lit(0.0), lambda acc, price: acc + price)
        # Materialize first: committing state requires reading every group, and a join may skip some.
        observed = self.forecasts.read().join(materialize(batch_df), QUOTE_KEY)
        scores = (
            observed.withColumn("quote_count", size("prices").cast("bigint"))
            .withColumn("actual", price_sum / col("quote_count"))
            .withColumn(
                "relative_error", relative_error(col("actual"), col("predicted"))
            )
        )
        self.scores.upsert(scores, QUOTE_KEY)
