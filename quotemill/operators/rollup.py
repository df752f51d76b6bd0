"""A rollup table of per-item time buckets, updated incrementally with new and late-arriving quotes.

Each bucket stores sums and counts rather than means, plus a bitmask of the hours already counted.
This makes merges idempotent: a duplicate from a replayed row or a retried batch is ignored because
its bit is already set, so no separate deduplication state is needed. It also means that a merged
quote can't be updated: after correcting stored quotes, rebuild the table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, try_divide, when, zeroifnull

from quotemill.functions.clock import bucket_start, check_divides_day, hour_bit
from quotemill.operators.screen import compute_price_metrics
from quotemill.schemas import (
    DOUBLE,
    INT,
    LONG,
    PANEL_MEASURES,
    QUOTE_KEY,
    TIMESTAMP,
    record,
)
from quotemill.sources.table import Table, collect_distinct_days

_BUCKETS_SCHEMA = record(
    item_id=LONG,
    datetime=TIMESTAMP,
    hours=INT,
    priced_count=INT,
    price_sum=DOUBLE,
    margin_sum=DOUBLE,
    volume_sum=DOUBLE,
)


class PriceRollup:
    """All items in ``n_hours`` buckets aligned to UTC midnight, without screening or imputation."""

    def __init__(self, spark: SparkSession, base_path: str, n_hours: int = 6) -> None:
        check_divides_day(n_hours)
        self.n_hours = n_hours
        self.table = Table(
            spark, f"{base_path}/prices_{n_hours}h", _BUCKETS_SCHEMA, by_day=True
        )
        self._hour_bits = [1 << hour for hour in range(n_hours)]

    def follow(self, prices: Table) -> None:
        """Merge the rows written to ``prices`` since the last merged version."""
        merged_version = self.table.version().progress
        latest_version = prices.version().number
        if merged_version < latest_version:
            self.merge(prices.written_after(merged_version), progress=latest_version)

    def merge(self, quotes: DataFrame, progress: int = 0) -> None:
        """Merge ``quotes`` idempotently, reading and rewriting only the affected day partitions."""
        affected_days = collect_distinct_days(quotes) if self.table.exists() else set()
        buckets = self._by_hour(quotes).join(
            self.table.read(affected_days), QUOTE_KEY, "full"
        )
        self.table.replace_days(self._add_new_hours(buckets), affected_days, progress)

    def read(self) -> DataFrame:
        """Return each bucket's mean price, mean margin, total volume and quote count."""
        return self.table.read().select(
            *QUOTE_KEY,
            try_divide("price_sum", "priced_count").alias("price"),
            try_divide("margin_sum", "priced_count").alias("margin"),
            col("volume_sum").alias("volume"),
            bit_count("hours").cast("bigint").alias("quote_count"),
        )

    def _by_hour(self, quotes: DataFrame) -> DataFrame:
        """Pivot quotes to one row per item and bucket, with a column for each measure and hour.

        Duplicate quotes map to the same column, so partial aggregation removes them before the
        shuffle.
        """
        pivot_cols = [
            F.max(when(col("hour") == bit, col(measure))).alias(f"{measure}_{bit}")
            for measure in PANEL_MEASURES
            for bit in self._hour_bits
        ]
        return (
            compute_price_metrics(quotes)
            .withColumn("hour", hour_bit("datetime", self.n_hours))
            .groupBy(
                "item_id", bucket_start("datetime", self.n_hours).alias("datetime")
            )
            .agg(bit_or("hour").alias("arriving"), *pivot_cols)
        )

    def _add_new_hours(self, buckets: DataFrame) -> DataFrame:
        """Add incoming values to the stored totals, skipping hours already set in the bitmask."""
        is_new = {bit: col("hours").bitwiseAND(bit) == 0 for bit in self._hour_bits}

        def get_new_values(measure: str) -> list[Column]:
            return [
                when(condition, col(f"{measure}_{bit}"))
                for bit, condition in is_new.items()
            ]

        increments = {
            "priced_count": [
                price.isNotNull().cast("int") for price in get_new_values("price")
            ]
        }
        for measure in PANEL_MEASURES:
            increments[f"{measure}_sum"] = [
                zeroifnull(value) for value in get_new_values(measure)
            ]
        return buckets.fillna(0, ["hours", "arriving", *increments]).select(
            *QUOTE_KEY,
            col("hours").bitwiseOR(col("arriving")).alias("hours"),
            *[
                sum(values, col(total_col)).alias(total_col)
                for total_col, values in increments.items()
            ],
        )
