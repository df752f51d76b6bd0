"""Build the calendar of expected hours and track which of them are stored.

The calendar DataFrames have one row per hour: under 9,000 per year of history, regardless of the
number of items. That bound makes them safe to broadcast or collect.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    posexplode,
    size,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import (
    DAY_HOURS,
    HOUR_SECONDS,
    TimeLike,
    current_time,
    to_hour_epoch,
)

# The first hour that the store covers.
ORIGIN = "2022-01-01 00:00"
# The most recent day is not loaded, because the upstream service may still revise it.
HOLD_BACK_HOURS = DAY_HOURS


def due_hours(now: TimeLike | None, origin: TimeLike = ORIGIN) -> range:
    """Return the hours eligible for loading, in epoch seconds, up to a day before ``now``.

    Uses the current time if ``now`` is ``None``.
    """
    last_hour = to_hour_epoch(now or current_time()) - HOLD_BACK_HOURS * HOUR_SECONDS
    return range(to_hour_epoch(origin), last_hour + HOUR_SECONDS, HOUR_SECONDS)


def _with_datetime(epochs_df: DataFrame) -> DataFrame:
    return epochs_df.select(
        timestamp_seconds("hour_epoch").alias("datetime"), "hour_epoch"
    )


def hourly_calendar(
    spark: SparkSession, now: TimeLike | None, origin: TimeLike = ORIGIN
) -> DataFrame:
    """Return one row per hour from ``origin`` to the last hour due at ``now``, both inclusive."""
    hours = due_hours(now, origin)
    return _with_datetime(
        spark.range(hours.start, hours.stop, hours.step, 1).toDF("hour_epoch")
    )


def hours_frame(spark: SparkSession, epochs: Iterable[int]) -> DataFrame:
    """Build a DataFrame with the calendar schema from hours in epoch seconds."""
    schema = schemas.record(hour_epoch=schemas.LONG)
    epochs_df = create_local_df(spark, schema, [(epoch,) for epoch in sorted(epochs)])
    return _with_datetime(epochs_df).coalesce(1)


def filter_by_hours(payloads_df: DataFrame, epochs: Iterable[int]) -> DataFrame:
    """Filter ``payloads_df`` to rows whose ``hour_epoch`` is in ``epochs``.

    Unlike a join, an IN predicate is pushed down to the scan, which can then skip archived data
    that was already loaded.
    """
    in_list = ", ".join(f"{epoch:d}L" for epoch in sorted(epochs))
    return payloads_df.where(f"hour_epoch IN ({in_list})" if in_list else "false")


def distinct_periods(df: DataFrame) -> DataFrame:
    """Return the distinct datetimes in ``df``."""
    return df.select("datetime").distinct()


def collect_hours(df: DataFrame) -> set[int]:
    """Collect the distinct hours in ``df`` as epoch seconds."""
    epochs_df = distinct_periods(df).select(unix_seconds("datetime"))
    return {epoch for (epoch,) in epochs_df.collect()}


def period_count(df: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct datetimes."""
    return df.agg(count_distinct("datetime").alias("period_count"))


def timeline(df: DataFrame) -> DataFrame:
    """Return the distinct datetimes with a zero-based ``period`` index and the ``period_count``."""
    times_df = distinct_periods(df).agg(
        sort_array(collect_list("datetime")).alias("times")
    )
    return times_df.select(
        posexplode("times").alias("period", "datetime"),
        size("times").alias("period_count"),
    )


def missing_hours(calendar_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the calendar hours that have no stored rows for any item."""
    return calendar_df.join(
        broadcast(distinct_periods(prices_df)), "datetime", "left_anti"
    )


def pending_hours(
    calendar_df: DataFrame, prices_df: DataFrame, blacklist_df: DataFrame
) -> DataFrame:
    """Return the calendar hours that are neither stored nor blacklisted as empty."""
    return missing_hours(
        calendar_df, prices_df.select("datetime").union(blacklist_df.select("datetime"))
    )


def mark_new_hours(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag that is true if a row's datetime is absent from ``previous_df``."""
    known_hours_df = distinct_periods(previous_df).withColumn("is_new", lit(False))
    flagged_df = df.join(broadcast(known_hours_df), "datetime", "left").fillna(
        {"is_new": True}
    )
    return flagged_df.select(*df.columns, "is_new")


def hour_ledger(
    calendar_df: DataFrame, prices_df: DataFrame, blacklist_df: DataFrame
) -> DataFrame:
    """Return each calendar hour's status ('stored', 'blacklisted' or 'pending') and quote count."""
    counts_df = prices_df.groupBy("datetime").agg(count("*").alias("quote_count"))
    blacklisted_hours_df = distinct_periods(blacklist_df).withColumn(
        "listed", lit(True)
    )
    status = (
        when(col("quote_count") > 0, "stored")
        .when(col("listed"), "blacklisted")
        .otherwise("pending")
    )
    return (
        calendar_df.join(broadcast(counts_df), "datetime", "left")
        .join(broadcast(blacklisted_hours_df), "datetime", "left")
        .select("datetime", "hour_epoch", status.alias("status"), "quote_count")
        .fillna({"quote_count": 0})
    )
