"""Filter stored quotes by liquidity and coverage to build the hourly panel."""

import math
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
)

from quotemill.functions import measures
from quotemill.functions.clock import bucket_number
from quotemill.operators.hours import period_count
from quotemill.schemas import QUOTE_MEASURES

# An item is liquid if its mean hourly traded value exceeds this threshold.
MIN_TRADED = 10_000_000
# Minimum fraction of the market's hours in which an item must have a quote.
COVERAGE = 0.95

# Skew detection: the sampling fraction, and the row count an item must exceed to be a hot key.
_PROBE_FRACTION = 0.01
_HEAVY_ROWS = 10_000
_MAX_HEAVY_ITEMS = 1_000
# Approximate maximum number of quotes sorted per task.
TASK_QUOTES = 1_000_000


class QuoteLoadEstimate(NamedTuple):
    """Estimated row count and a predicate matching hot keys (``None`` if there are none)."""

    row_count: int
    heavy: Column | None


def estimate_load(prices: DataFrame) -> QuoteLoadEstimate:
    """Estimate size and skew from a sample. A hot key has far more rows than hours of history."""
    item_id = col("item_id")
    estimated_rows = count("*") / _PROBE_FRACTION
    span_hours = bucket_number(F.max("datetime")) - bucket_number(F.min("datetime"))
    is_hot_key = estimated_rows > greatest(2 * span_hours, lit(_HEAVY_ROWS))
    sample = prices.where(item_id.isNotNull()).sample(fraction=_PROBE_FRACTION, seed=0)
    counts = sample.rollup("item_id").agg(
        estimated_rows.alias("rows"), is_hot_key.alias("is_heavy")
    )
    # The rollup's grand total has a null item_id, so it sorts first.
    skew_stats = counts.where(item_id.isNull() | col("is_heavy")).orderBy("item_id")
    total, *hot_keys = skew_stats.take(_MAX_HEAVY_ITEMS + 2) or [None]
    row_count = round(total.rows) if total else 0
    if len(hot_keys) > _MAX_HEAVY_ITEMS:
        return QuoteLoadEstimate(row_count, lit(True))
    return QuoteLoadEstimate(
        row_count, item_id.isin([row.item_id for row in hot_keys]) if hot_keys else None
    )


def _repartition_by_item(prices: DataFrame, row_count: int) -> DataFrame:
    """Repartition by item, scaling the number of partitions with the row count.

    Spark sizes partitions by compressed bytes, but sorting quotes takes tens of times more memory.
    """
    if row_count <= TASK_QUOTES:
        return prices.repartition("item_id")
    cores = prices.sparkSession.sparkContext.defaultParallelism
    return prices.repartition(
        cores * math.ceil(row_count / TASK_QUOTES / cores), "item_id"
    )


def distinct_quotes(prices: DataFrame) -> DataFrame:
    """Deduplicate quotes to one row per item and hour, partitioned by item and sorted by time.

    This is the only shuffle the hourly rows need: downstream aggregations, windows and joins by
    item reuse it. Replayed writes can skew the table toward one item, so hot keys are deduplicated
    first, across all tasks. Sampling only determines which items get that extra step and the
    number of partitions; the result is exact either way.

    All input columns are read and compared so that every consumer reuses the same shuffle. Select
    only the required columns before calling.
    """
    # Joins would push this filter down to only some consumers, preventing exchange reuse.
    prices = prices.where(isnotnull("item_id"))
    row_count, is_hot_key = estimate_load(prices)
    if is_hot_key is not None:
        prices = prices.where(~is_hot_key).union(prices.where(is_hot_key).distinct())
    # Pre-sorting on a single integer uses radix sort and makes the sort by item and time cheap.
    partitioned = _repartition_by_item(prices, row_count).sortWithinPartitions(
        "item_id"
    )
    # Duplicates are adjacent once sorted by time, so detecting them needs no hash table.
    row = struct(*prices.columns)
    is_duplicate = lag(row).over(measures.item_time_window()).eqNullSafe(row)
    return (
        partitioned.withColumn("is_copy", is_duplicate)
        .where(~col("is_copy"))
        .drop("is_copy")
    )


def compute_item_activity(quotes: DataFrame) -> DataFrame:
    """Return each item's quote count and mean traded value. Missing hours don't count as zeros."""
    return quotes.groupBy("item_id").agg(
        count("*").alias("quote_count"),
        avg(measures.traded_value()).alias("mean_traded"),
    )


def with_activity(quotes: DataFrame) -> DataFrame:
    """Add the per-item metrics of :func:`compute_item_activity` to every row."""
    item_window = measures.item_history_window()
    return quotes.select(
        "*",
        count("*").over(item_window).alias("quote_count"),
        avg(measures.traded_value()).over(item_window).alias("mean_traded"),
    )


def is_liquid(min_traded: float = MIN_TRADED) -> Column:
    """Return whether ``mean_traded`` is strictly above the threshold."""
    return measures.exceeds(col("mean_traded"), min_traded)


def required_count(num_periods: Column, coverage: float = COVERAGE) -> Column:
    """Return the rows required for ``coverage``, using exact decimals and half-even rounding."""
    return bround(num_periods * lit(Decimal(str(coverage)))).cast("bigint")


def liquid_items(quotes: DataFrame, min_traded: float = MIN_TRADED) -> DataFrame:
    """Filter quotes to liquid items."""
    return with_activity(quotes).where(is_liquid(min_traded)).select(quotes.columns)


def filter_covered_items(quotes: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Filter to items that meet the coverage threshold over the timestamps in ``quotes``."""
    return _filter_by_coverage(with_activity(quotes), coverage).select(quotes.columns)


def _filter_by_coverage(quotes_with_activity: DataFrame, coverage: float) -> DataFrame:
    min_count = required_count(period_count(quotes_with_activity).scalar(), coverage)
    return quotes_with_activity.where(col("quote_count") >= min_count)


def compute_price_metrics(quotes: DataFrame) -> DataFrame:
    """Replace the four raw quote measures with price, margin and volume."""
    return quotes.withColumns(
        {
            "price": measures.mid_price(),
            "margin": measures.margin(),
            "volume": measures.volume(),
        }
    ).drop(*QUOTE_MEASURES)


def attach_names(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``name`` after ``item_id``, with null for items missing from the catalog.

    Names can be long, so join them last to keep them out of sorts and shuffles.
    """
    names = catalog.select(col("id").alias("item_id"), "name")
    other_cols = [column for column in rows.columns if column != "item_id"]
    return rows.join(names, "item_id", "left").select("item_id", "name", *other_cols)


def build_screened_panel(
    prices: DataFrame, min_traded: float = MIN_TRADED, coverage: float = COVERAGE
) -> DataFrame:
    """Return hourly price, margin and volume for liquid items with sufficient coverage.

    Coverage is measured after liquidity, so hours in which only illiquid items traded don't count.
    """
    liquid_quotes = with_activity(distinct_quotes(prices)).where(is_liquid(min_traded))
    return compute_price_metrics(
        _filter_by_coverage(liquid_quotes, coverage).select(prices.columns)
    )
