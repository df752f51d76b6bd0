"""Detect and fill gaps in each item's time series.

Periods are the distinct datetimes in the data, not all calendar hours. Missing periods are derived
from adjacent rows with lag and lead, so a full item-by-time grid is never joined or shuffled.
Only the timeline is broadcast, and it has at most one row per calendar hour.

Building the timeline takes a separate pass, so rows are first materialized with their fill context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from quotemill.functions.measures import (
    item_time_window,
    stable_mean,
    item_history_window,
)
from quotemill.operators.hours import timeline
from quotemill.schemas import PANEL_MEASURES
from quotemill.session import materialize


def item_columns(panel: DataFrame) -> list[str]:
    """Return the columns that identify an item: ``item_id``, and ``name`` if present."""
    return [column for column in ("item_id", "name") if column in panel.columns]


def with_fill_context(df: DataFrame, is_present: Column | None = None) -> DataFrame:
    """Add a ``links`` struct with the per-item context needed for gap filling.

    The struct holds a first-row flag, the next row's datetime and the mean of each measure. If
    ``is_present`` is given, only matching rows are used; the rest must be dropped before filling.
    """
    measures = [name for name in PANEL_MEASURES if name in df.columns]
    observation = struct("datetime", *measures)
    fill_context = struct(
        expr("lag(own.datetime) IGNORE NULLS")
        .over(item_time_window())
        .isNull()
        .alias("is_first"),
        expr("lead(own.datetime) IGNORE NULLS")
        .over(item_time_window())
        .alias("next_time"),
        *[
            stable_mean(f"own.{name}", item_history_window()).alias(name)
            for name in measures
        ],
    )
    masked_df = df.withColumn(
        "own", observation if is_present is None else when(is_present, observation)
    )
    return masked_df.withColumn("links", fill_context).drop("own")


def _with_period_ranges(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with the range each covers (``period`` to ``reach``), and the timeline."""
    context_df = df if "links" in df.columns else materialize(with_fill_context(df))
    periods_df = timeline(context_df)
    next_periods_df = periods_df.select(
        col("datetime").alias("next_time"), col("period").alias("next")
    )
    ranges_df = (
        context_df.join(broadcast(periods_df), "datetime")
        .select("*", "links.is_first", "links.next_time")
        .join(broadcast(next_periods_df), "next_time", "left")
        .withColumn("reach", coalesce("next", "period_count") - 1)
    )
    return ranges_df, periods_df


def _with_period_datetime(
    df: DataFrame, periods_df: DataFrame, period_col: str, output_col: str
) -> DataFrame:
    """Look up the datetime for the period index in ``period_col`` and add it as ``output_col``."""
    lookup_df = periods_df.select(
        col("period").alias(period_col), col("datetime").alias(output_col)
    )
    return df.join(broadcast(lookup_df), period_col)


def _densify_with_fill_context(panel: DataFrame) -> DataFrame:
    item_cols = item_columns(panel)
    value_cols = [
        column
        for column in panel.columns
        if column not in (*item_cols, "datetime", "links")
    ]
    ranges_df, periods_df = _with_period_ranges(panel)
    start = when(col("is_first"), 0).otherwise(col("period"))
    exploded_df = ranges_df.drop("datetime").withColumn(
        "slot", explode(sequence(start, "reach"))
    )
    is_imputed = col("slot") != col("period")
    return _with_period_datetime(exploded_df, periods_df, "slot", "datetime").select(
        *item_cols,
        "datetime",
        *[when(~is_imputed, col(column)).alias(column) for column in value_cols],
        is_imputed.alias("imputed"),
        "links",
    )


def densify(panel: DataFrame) -> DataFrame:
    """Add a row for each missing item and period, with null values and ``imputed`` set to true."""
    return _densify_with_fill_context(panel).drop("links")


def item_time_grid(panel: DataFrame) -> DataFrame:
    """Return every combination of item and period in the panel."""
    return densify(panel.drop(*PANEL_MEASURES)).select(*item_columns(panel), "datetime")


def impute_item_mean(panel: DataFrame) -> DataFrame:
    """Impute null price, margin and volume values with the per-item mean, where one exists."""
    window = item_history_window()
    return panel.withColumns(
        {name: coalesce(name, stable_mean(name, window)) for name in PANEL_MEASURES}
    )


def fill_missing(panel: DataFrame) -> DataFrame:
    """Densify the panel and impute missing values with the per-item mean."""
    fill_exprs = {name: coalesce(name, f"links.{name}") for name in PANEL_MEASURES}
    return _densify_with_fill_context(panel).withColumns(fill_exprs).drop("links")


def gap_runs(df: DataFrame) -> DataFrame:
    """Return each item's maximal runs of missing periods, including leading and trailing gaps."""
    ranges_df, periods_df = _with_period_ranges(df.select("item_id", "datetime"))
    period = col("period")
    leading_gap = struct(lit(0).alias("first"), (period - 1).alias("last"))
    next_gap = struct((period + 1).alias("first"), col("reach").alias("last"))
    gaps_df = (
        ranges_df.where(col("is_first") | (col("reach") > period))
        .select("item_id", inline(array(when(col("is_first"), leading_gap), next_gap)))
        .where(col("first") <= col("last"))
    )
    gaps_df = _with_period_datetime(
        _with_period_datetime(gaps_df, periods_df, "first", "gap_start"),
        periods_df,
        "last",
        "gap_end",
    )
    gap_length = (col("last") - col("first") + 1).cast("bigint")
    return gaps_df.select(
        "item_id", "gap_start", "gap_end", gap_length.alias("missing_periods")
    )
