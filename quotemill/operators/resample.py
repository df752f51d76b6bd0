"""Aggregate an hourly panel to wider time buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from quotemill.functions.clock import (
    DAY_HOURS,
    bucket_number,
    bucket_time,
    check_bucket_width,
)
from quotemill.functions.measures import stable_mean
from quotemill.operators.screen import attach_names


def resample(panel: DataFrame, catalog: DataFrame, n_hours: int) -> DataFrame:
    """Compute each named item's mean price, mean margin and total volume per ``n_hours`` bucket.

    Buckets are aligned to UTC midnight on the day of the item's first row, which matters when the
    width doesn't divide the day. Empty buckets between an item's first and last are kept, with
    null means and zero volume. Items without a name in ``catalog`` are dropped.
    """
    check_bucket_width(n_hours)
    item_window = Window.partitionBy("item_id")
    hour = bucket_number("datetime")
    start = col("start")
    origin = lit(0)
    if DAY_HOURS % n_hours:
        origin = (
            bucket_number(F.min("datetime").over(item_window), DAY_HOURS) * DAY_HOURS
        )
    buckets = (
        panel.withColumn("start", hour - pmod(hour - origin, lit(n_hours)))
        .groupBy("item_id", "start")
        .agg(
            stable_mean("price").alias("price"),
            avg("margin").alias("margin"),
            F.sum("volume").alias("volume"),
        )
    )

    padding_end = coalesce(
        lead("start").over(item_window.orderBy("start")) - n_hours, start
    )
    is_observed = col("slot") == start
    padded = (
        buckets.withColumn("reach", padding_end)
        .withColumn("slot", explode(sequence("start", "reach", lit(n_hours))))
        .select(
            "item_id",
            bucket_time(col("slot")).alias("datetime"),
            when(is_observed, col("price")).alias("price"),
            when(is_observed, col("margin")).alias("margin"),
            coalesce(when(is_observed, col("volume")), lit(0.0)).alias("volume"),
        )
    )
    return attach_names(padded, catalog).where(col("name").isNotNull())
