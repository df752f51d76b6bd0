"""Build DataFrames for exploratory charts: bands, histograms, scaled series and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    least,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from quotemill.functions.measures import seeded_sort_key, item_history_window
from quotemill.operators.spikes import price_change
from quotemill.schemas import QUOTE_KEY

SEED = 42


def price_band(panel: DataFrame, item_id: int | None = None) -> DataFrame:
    """Return prices with a +/- margin band and a chart title, optionally filtered to one item."""
    if item_id is not None:
        panel = panel.where(col("item_id") == item_id)
    price, margin = col("price"), col("margin")
    return panel.select(
        *QUOTE_KEY,
        concat("name", lit(" prices")).alias("title"),
        price,
        (price - margin).alias("band_low"),
        (price + margin).alias("band_high"),
    )


def price_change_histogram(panel: DataFrame, bins: int = 500) -> DataFrame:
    """Count each item's price changes in equal-width bins between its minimum and maximum change.

    Bins include their lower edge, and the last also includes its upper edge. Empty bins are
    omitted. If all of an item's changes are equal, the range is that value +/- 0.5.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin: {bins}")
    min_change = F.min("price_change").over(item_history_window())
    max_change = F.max("price_change").over(item_history_window())
    padding = when(min_change == max_change, 0.5).otherwise(0.0)
    change = col("price_change")
    low = col("low")
    high = col("high")
    # Rounding error in the division could select the wrong bin, so use it only to find the nearest
    # edge. Determine the side by comparing two products that are equal for a value on that edge.
    edge = rint((change - low) * bins / (high - low))
    is_below_edge = (bins - edge) * (change - low) < edge * (high - change)
    bin_index = least(edge.cast("int") - is_below_edge.cast("int"), lit(bins - 1))
    return (
        price_change(panel)
        .withColumns({"low": min_change - padding, "high": max_change + padding})
        .groupBy("item_id", "low", "high", bin_index.alias("bin"))
        .count()
        .select(
            "item_id",
            "bin",
            (low + col("bin") * (high - low) / bins).alias("bin_low"),
            (low + (col("bin") + 1) * (high - low) / bins).alias("bin_high"),
            col("count").alias("change_count"),
        )
    )


def standardize(panel: DataFrame) -> DataFrame:
    """Add ``price_scaled``, the per-item z-score (sample stddev); null if the price is constant."""
    window = item_history_window()
    mean = avg("price").over(window)
    stddev = stddev_samp("price").over(window)
    return panel.withColumn("price_scaled", try_divide(col("price") - mean, stddev))


def minmax_scale(panel: DataFrame) -> DataFrame:
    """Add ``price_scaled``, min-max scaled to [0, 1] per item; null if the price is constant."""
    low = F.min("price").over(item_history_window())
    high = F.max("price").over(item_history_window())
    return panel.withColumn("price_scaled", try_divide(col("price") - low, high - low))


def sample_items(panel: DataFrame, size: int = 10, seed: int = SEED) -> DataFrame:
    """Return all rows for a deterministic sample of ``size`` distinct items."""
    sampled_ids_df = (
        panel.select("item_id")
        .distinct()
        .orderBy(seeded_sort_key(seed), "item_id")
        .limit(size)
    )
    return panel.join(sampled_ids_df, "item_id", "left_semi")


def sort_series(panel: DataFrame) -> DataFrame:
    """Sort the panel by item, then time."""
    return panel.orderBy(*QUOTE_KEY)


def first_n(
    df: DataFrame, n: int = 5, order_by: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, as a preview."""
    return df.orderBy(*order_by).limit(n)


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values in ascending order; strings sort by Unicode code point."""
    return df.select(column).distinct().orderBy(column)
