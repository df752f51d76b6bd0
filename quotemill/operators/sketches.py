"""Market-wide statistics using mergeable sketches to avoid shuffling a whole day to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    unix_date,
)

from quotemill.functions import measures
from quotemill.functions.clock import DAY_HOURS, hour_bit, utc_day

# A HyperLogLog sketch with 2**14 registers has a relative standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def _compute_approx_percentiles(
    df: DataFrame,
    group_cols: list[str],
    count_col: str,
    percents: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Estimate percentiles of ``value`` per group, with relative rank error <= 1/``accuracy``."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        df.where(col("value").isNotNull())
        .groupBy(group_cols)
        .agg(count("*").alias(count_col), estimates.alias("estimates"))
        .select(
            *group_cols,
            count_col,
            posexplode("estimates").alias("position", "estimate"),
        )
        .withColumn("pct", get(lit(list(percents)), "position"))
        .select(*group_cols, "pct", count_col, "estimate")
    )


def price_change_quantiles(
    quotes: DataFrame,
    percents: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of the items' relative quote-to-quote price changes per UTC day."""
    prev_price = lag("price").over(measures.item_time_window())
    changes = quotes.withColumn("price", measures.mid_price()).select(
        utc_day("datetime").alias("utc_day"),
        try_divide(col("price") - prev_price, prev_price).alias("value"),
    )
    return _compute_approx_percentiles(
        changes, ["utc_day"], "change_count", percents, accuracy
    )


def traded_value_quantiles(
    prices: DataFrame, percents: Sequence[int] = range(1, 100), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of hourly traded value over all deduplicated quotes."""
    traded_values = prices.select(
        "item_id", "datetime", measures.traded_value().alias("value")
    ).distinct()
    return _compute_approx_percentiles(
        traded_values, [], "value_count", percents, accuracy
    )


def estimate_active_items(prices: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct item counts for each UTC day."""
    daily_sketches = prices.groupBy(utc_day("datetime").alias("utc_day")).agg(
        bit_count(bit_or(hour_bit("datetime", DAY_HOURS)))
        .cast("bigint")
        .alias("stored_hours"),
        hll_sketch_agg("item_id", _HLL_LOG_REGISTERS).alias("items"),
    )

    def estimate_distinct_items(start_offset: int) -> Column:
        # This unpartitioned window holds one sketch of a few KB per day, regardless of item count.
        window = Window.orderBy(unix_date("utc_day")).rangeBetween(start_offset, 0)
        return hll_sketch_estimate(hll_union_agg("items").over(window))

    return daily_sketches.select(
        "utc_day",
        "stored_hours",
        hll_sketch_estimate("items").alias("day_items"),
        estimate_distinct_items(-6).alias("week_items"),
        estimate_distinct_items(Window.unboundedPreceding).alias("total_items"),
    )
