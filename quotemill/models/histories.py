"""Reshape the inputs and outputs of models that operate on per-item price histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, posexplode_outer, raise_error, when

from quotemill.operators.backtest import Folds
from quotemill.operators.distribute import ensure_min_partitions
from quotemill.operators.reshape import collect_ordered_list


def price_histories(folds: Folds) -> DataFrame:
    """Collect each item's prices into a time-ordered ``prices`` array, preserving nulls.

    The panel must be dense, like the clean panel. Array length is bounded by the date range.
    """
    prices = collect_ordered_list("price", "datetime")
    validated_prices = when(count("*") == len(folds.hours), prices).otherwise(
        raise_error("The panel must have a row for every item and datetime")
    )
    return ensure_min_partitions(
        folds.panel.groupBy("item_id").agg(validated_prices.alias("prices"))
    )


def explode_forecasts(forecasts: DataFrame, folds: Folds) -> DataFrame:
    """Explode each item's ``forecasts`` array, ordered by fold and step, into a row per element."""
    horizon = folds.sizes.horizon
    position = col("position")
    # A non-outer explode would make Spark compute the array twice, once just to filter empty ones.
    elements = posexplode_outer("forecasts").alias("position", "forecast")
    return forecasts.select("item_id", elements).select(
        "item_id",
        floor(position / horizon).cast("int").alias("fold"),
        (position % horizon).alias("step"),
        "forecast",
    )
