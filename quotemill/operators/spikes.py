"""Detect and remove price spikes using the z-score of each hourly price change.

The test is one-sided, so a one-hour crash is kept and the rebound row after it is removed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from quotemill.functions.measures import exceeds, item_time_window, item_history_window
from quotemill.schemas import DOUBLE, LONG, record
from quotemill.session import materialize

# Z-score thresholds for removing rows during cleaning and flagging them for review, respectively.
SPIKE_THRESHOLD = 3
REVIEW_THRESHOLD = 5

MOMENTS_SCHEMA = record(count=LONG, sum=DOUBLE, squares=DOUBLE)


def _price_change_from(prev_price: Column) -> Column:
    return coalesce(col("price") - prev_price, lit(0.0))


def change_moments(window: WindowSpec | None = None) -> Column:
    """Return the count, sum and sum of squares of ``price_change`` over a group or ``window``."""
    change = col("price_change")
    aggregates = count(change), F.sum(change), F.sum(change * change)
    return struct(*[agg.over(window) if window else agg for agg in aggregates]).cast(
        MOMENTS_SCHEMA
    )


def _scaled_stddev(moments: Column) -> Column:
    """Return the population standard deviation multiplied by the count."""
    return sqrt(moments["count"] * moments["squares"] - moments["sum"] * moments["sum"])


def zscore_from_moments(moments: Column) -> Column:
    """Compute the z-score of ``price_change`` from ``moments``; null if the price is constant.

    Sums of integer or half-integer prices are exact and division happens last, so rounding doesn't
    push a score equal to a threshold above it. Every series starts with a change of 0, which
    prevents catastrophic cancellation in the subtraction.
    """
    scaled_deviation = moments["count"] * col("price_change") - moments["sum"]
    return try_divide(scaled_deviation, _scaled_stddev(moments))


def price_change_at_zscore(zscore: float, moments: Column) -> Column:
    """Return the price change corresponding to ``zscore`` for the given ``moments``."""
    return (moments["sum"] + zscore * _scaled_stddev(moments)) / moments["count"]


def _with_zscore(changes: DataFrame) -> DataFrame:
    with_moments = changes.withColumn("moments", change_moments(item_history_window()))
    return with_moments.withColumn("zscore", zscore_from_moments(col("moments"))).drop(
        "moments"
    )


def is_spike(threshold: float = SPIKE_THRESHOLD) -> Column:
    """Return whether ``zscore`` is strictly above the threshold."""
    return exceeds(col("zscore"), threshold)


def price_change(panel: DataFrame) -> DataFrame:
    """Add the price change from the item's previous row, regardless of gaps; 0 if undefined."""
    return panel.withColumn(
        "price_change", _price_change_from(lag("price").over(item_time_window()))
    )


def price_change_zscore(panel: DataFrame) -> DataFrame:
    """Add ``price_change`` and its ``zscore``, using the per-item mean and population stddev."""
    return _with_zscore(price_change(panel))


def flag_anomalies(panel: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Compute z-scores and set ``anomalous`` to 1 for spikes and 0 otherwise."""
    return price_change_zscore(panel).withColumn(
        "anomalous", is_spike(threshold).cast("int")
    )


def remove_outliers(panel: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Remove price spikes in a single pass. Items with a constant price keep all rows."""
    return price_change_zscore(panel).where(~is_spike(threshold)).select(panel.columns)


class OutlierRemovalResult(NamedTuple):
    """The remaining and removed rows after iterative outlier removal."""

    remaining: DataFrame
    removed: DataFrame


def remove_outliers_iteratively(
    panel: DataFrame, threshold: float = SPIKE_THRESHOLD, max_passes: int = 5
) -> OutlierRemovalResult:
    """Remove spikes over multiple passes, rescoring each time as large spikes mask small ones.

    Removed rows include the ``round_number``, ``price_change`` and ``zscore`` at removal. They are
    flagged rather than dropped between passes so that all passes share one sort of the panel.
    Once a pass removes nothing, later passes have no effect.
    """
    preceding_window = item_time_window().rowsBetween(Window.unboundedPreceding, -1)
    is_retained = col("removal").isNull()
    # Wrap the price in a struct so ignorenulls skips removed rows but not retained null prices.
    prev_price = last(when(is_retained, struct("price")), ignorenulls=True).over(
        preceding_window
    )["price"]
    null_removal = lit(None).cast(
        "struct<round_number:int,price_change:double,zscore:double>"
    )

    flagged = panel.withColumn("removal", null_removal)
    for round_number in range(1, max_passes + 1):
        removal_info = struct(
            lit(round_number).alias("round_number"), "price_change", "zscore"
        )
        removal = when(is_spike(threshold), removal_info).otherwise(col("removal"))
        changes = flagged.withColumn(
            "price_change", when(is_retained, _price_change_from(prev_price))
        )
        flagged = _with_zscore(changes).withColumn("removal", removal)
    flagged = materialize(flagged.select(*panel.columns, "removal"))
    return OutlierRemovalResult(
        remaining=flagged.where(is_retained).select(panel.columns),
        removed=flagged.where(~is_retained).select(*panel.columns, "removal.*"),
    )
