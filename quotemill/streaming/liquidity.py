"""Incrementally update the liquidity screen from a stream of snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, try_divide
from pyspark.sql.types import BooleanType

from quotemill.functions.measures import traded_value
from quotemill.operators.screen import MIN_TRADED, is_liquid
from quotemill.schemas import DOUBLE, LONG, PRICES_SCHEMA, QUOTE_KEY, record
from quotemill.sources.payloads import (
    get_first_fetched_quotes,
    explode_snapshot_entries,
)
from quotemill.sources.table import Table
from quotemill.streaming.fetches import merge_first_fetches
from quotemill.streaming.landing import process_available_batches

_SUMS_SCHEMA = record(quote_count=LONG, traded_count=LONG, traded_sum=DOUBLE)
_TOTALS_SCHEMA = record(record(item_id=LONG), _SUMS_SCHEMA, was_liquid=BooleanType())


class LiquidityMonitor:
    """Maintain running totals per item along with the underlying quotes.

    Incoming quotes are deduplicated against only the matching day partitions of the quotes table.
    The totals record which version of that table they include, so retries never double-count.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, min_traded: float = MIN_TRADED
    ) -> None:
        self.min_traded = min_traded
        self.checkpoint = f"{base_dir}/checkpoint"
        self.quotes = Table(spark, f"{base_dir}/quotes", PRICES_SCHEMA, by_day=True)
        self.totals = Table(spark, f"{base_dir}/totals", _TOTALS_SCHEMA)

    def start_from(self, prices_path: str) -> None:
        """Bootstrap the totals from prices stored as Parquet. No-op if the totals exist."""
        if self.totals.exists():
            return
        self.quotes.adopt(prices_path)
        totals = _with_mean_traded(_aggregate_traded_totals(self.quotes.read()))
        baseline = totals.withColumn("was_liquid", is_liquid(self.min_traded))
        self.totals.overwrite(baseline, progress=self.quotes.version().number)

    def run(self, snapshots: DataFrame) -> None:
        """Update the totals with each quote's earliest fetch, regardless of arrival order."""
        process_available_batches(snapshots, self._count, self.checkpoint)

    def read(self) -> DataFrame:
        """Return each item's mean traded value with its current and baseline liquidity flags."""
        totals = _with_mean_traded(self.totals.read()).withColumn(
            "is_liquid", is_liquid(self.min_traded)
        )
        return totals.select(
            "item_id", "quote_count", "mean_traded", "is_liquid", "was_liquid"
        )

    def _count(self, batch_df: DataFrame) -> None:
        quotes = get_first_fetched_quotes(explode_snapshot_entries(batch_df))
        merge_first_fetches(
            self.quotes, quotes, progress=self.quotes.version().number + 1
        )
        processed_version = self.totals.version().progress
        current_version = self.quotes.version()
        if processed_version == current_version.number:
            return
        totals = self.totals.read()
        if current_version.progress > processed_version:
            # A previously aggregated quote was replaced, so recompute the sums in full.
            totals = totals.select("item_id", "was_liquid")
            processed_version = 0
        increments = _aggregate_traded_totals(
            self.quotes.written_after(processed_version)
        ).withColumn("was_liquid", lit(False))
        by_item = totals.unionByName(increments, allowMissingColumns=True).groupBy(
            "item_id"
        )
        sum_exprs = [F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]
        merged = by_item.agg(*sum_exprs, bool_or("was_liquid").alias("was_liquid"))
        self.totals.overwrite(merged, progress=current_version.number)


def _aggregate_traded_totals(quotes: DataFrame) -> DataFrame:
    traded_values = quotes.select(*QUOTE_KEY, traded_value().alias("traded")).distinct()
    return traded_values.groupBy("item_id").agg(
        count("*").alias("quote_count"),
        count("traded").alias("traded_count"),
        F.sum("traded").alias("traded_sum"),
    )


def _with_mean_traded(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_traded", try_divide("traded_sum", "traded_count"))
