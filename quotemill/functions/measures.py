"""Derived quote metrics and per-item window specifications.

The windows assume one row per item and hour, so partition size is bounded by the number of hours
in the calendar, regardless of the number of items.
"""

import sys

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, greatest, lit, md5, when


def mid_price() -> Column:
    """Return the mean of the high and low prices, not weighted by volume."""
    return (col("avg_high_price") + col("avg_low_price")) / 2


def margin() -> Column:
    """Return the high price minus the low price. The result can be negative."""
    return col("avg_high_price") - col("avg_low_price")


def volume() -> Column:
    """Return the total volume on both sides, summed as doubles to avoid overflow."""
    return col("high_price_volume").cast("double") + col("low_price_volume")


def traded_value() -> Column:
    """Return the high-side traded value (price times volume), used as the liquidity metric."""
    return col("avg_high_price") * col("high_price_volume")


def relative_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute relative error, clamping the denominator to avoid division by zero."""
    return F.abs(actual - predicted) / greatest(
        F.abs(actual), lit(sys.float_info.epsilon)
    )


def exceeds(value: Column, threshold: float) -> Column:
    """Return whether ``value`` is strictly greater than ``threshold``. Nulls evaluate to false."""
    return coalesce(value > threshold, lit(False))


def stable_mean(column: str, window: WindowSpec | None = None) -> Column:
    """Return a mean that is exact for a constant series, so rounding error adds no variance."""
    minimum = F.min(column)
    maximum = F.max(column)
    mean = avg(column)
    if window is not None:
        minimum = minimum.over(window)
        maximum = maximum.over(window)
        mean = mean.over(window)
    return when(minimum == maximum, minimum).otherwise(mean)


def seeded_sort_key(seed: int) -> Column:
    """Return a deterministic pseudorandom sort key per item, independent of partitioning."""
    return md5(concat(lit(f"{seed}:"), col("item_id").cast("string")))


def item_time_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by ascending time."""
    return Window.partitionBy("item_id").orderBy("datetime")


def item_history_window() -> WindowSpec:
    """Return an unbounded per-item window, ordered for deterministic sums and sort reuse."""
    return item_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
