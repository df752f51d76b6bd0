"""Data quality reports on the rows that cleaning retains, drops and imputes.

Most reports need both per-item and per-hour statistics, and compute them in a single pass over the
quotes. An hour passes a screen if any of its items does, so a per-hour maximum is enough to count
the periods at any threshold afterwards.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from quotemill.functions.clock import DAY_HOURS, bucket_number
from quotemill.operators import screen, spikes
from quotemill.operators.panel import CleaningConfig
from quotemill.schemas import ACTIVITY_COLUMNS
from quotemill.session import materialize


class _Tallies(NamedTuple):
    items: DataFrame
    hours: DataFrame

    def where(self, condition: Column) -> "_Tallies":
        return _Tallies(self.items.where(condition), self.hours.where(condition))


def _aggregate_quote_stats(quotes: DataFrame, *extra_aggs: Column) -> _Tallies:
    """Compute max ``mean_traded``, max ``quote_count`` and ``extra_aggs`` per item and per hour."""
    stats = materialize(
        quotes.groupingSets([["item_id"], ["datetime"]], "item_id", "datetime").agg(
            F.max("quote_count").alias("quote_count"),
            F.max("mean_traded").alias("mean_traded"),
            *extra_aggs,
        )
    )
    is_item_row = col("item_id").isNotNull()
    return _Tallies(
        stats.where(is_item_row).drop("datetime"),
        stats.where(~is_item_row).drop("item_id"),
    )


def _get_quotes_with_activity(prices: DataFrame) -> DataFrame:
    return screen.with_activity(screen.distinct_quotes(prices))


def _sum_if(condition: Column, value_col: str) -> Column:
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def item_screen_report(
    prices: DataFrame, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Report each item's activity, required coverage and verdict: illiquid, sparse or kept."""
    items, hours = _aggregate_quote_stats(
        _get_quotes_with_activity(prices.select(ACTIVITY_COLUMNS))
    )
    is_liquid = screen.is_liquid(rules.min_traded)
    periods = lit(hours.where(is_liquid).count()).cast("bigint")
    required_count = screen.required_count(periods, rules.coverage)
    verdict = (
        when(~is_liquid, "illiquid")
        .when(col("quote_count") < required_count, "sparse")
        .otherwise("kept")
    )
    report_cols = {
        "period_count": periods,
        "required_count": required_count,
        "verdict": verdict,
    }
    return items.withColumns(report_cols)


def screen_threshold_sweep(
    prices: DataFrame, thresholds: Sequence[int], coverage_percents: Sequence[int]
) -> DataFrame:
    """Count retained items and rows for each threshold and coverage pair, without rescreening."""
    items, hours = _aggregate_quote_stats(
        _get_quotes_with_activity(prices.select(ACTIVITY_COLUMNS))
    )
    liquid_hours = [count_if(screen.is_liquid(threshold)) for threshold in thresholds]
    period_counts = hours.agg(*liquid_hours).first()

    def build_outcome(threshold: int, periods: Column, percent: int) -> Column:
        is_liquid = screen.is_liquid(threshold)
        passes_screens = is_liquid & (
            col("quote_count") >= screen.required_count(periods, percent / 100)
        )
        return struct(
            lit(threshold).cast("bigint").alias("min_traded"),
            lit(percent).alias("coverage_percent"),
            count_if(is_liquid).alias("liquid_items"),
            periods.cast("bigint").alias("period_count"),
            count_if(passes_screens).alias("kept_items"),
            _sum_if(passes_screens, "quote_count").alias("kept_rows"),
        )

    outcomes = [
        build_outcome(threshold, lit(periods), percent)
        for threshold, periods in zip(thresholds, period_counts, strict=True)
        for percent in coverage_percents
    ]
    return items.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def market_spike_hours(
    panel: DataFrame, threshold: float = spikes.SPIKE_THRESHOLD
) -> DataFrame:
    """Report hours with spikes and the share of items affected, which is high in a market shock."""
    spike_count = count_if(spikes.is_spike(threshold))
    return (
        spikes.price_change_zscore(panel)
        .groupBy("datetime")
        .agg(
            count("*").alias("item_count"),
            spike_count.alias("spike_count"),
            (spike_count / count("*")).alias("spike_share"),
            F.max("zscore").alias("max_zscore"),
        )
        .where(col("spike_count") > 0)
    )


def _aggregate_outlier_removal_stats(
    quotes: DataFrame, rules: CleaningConfig
) -> tuple[_Tallies, Column]:
    """Return statistics on non-spike rows and the row count required by the coverage screen."""
    is_liquid = screen.is_liquid(rules.min_traded)
    is_inlier = ~spikes.is_spike(rules.spike_threshold)
    stats = _aggregate_quote_stats(
        spikes.price_change_zscore(screen.compute_price_metrics(quotes)),
        count_if(is_inlier).alias("kept_count"),
        F.sum(when(is_inlier, col("volume"))).alias("kept_volume"),
        F.max(when(is_liquid, col("quote_count"))).alias("longest_liquid"),
        F.max(when(is_liquid & is_inlier, col("quote_count"))).alias("longest_kept"),
    )
    periods = lit(stats.hours.where(is_liquid).count())
    return stats, screen.required_count(periods, rules.coverage)


def imputation_report(
    prices: DataFrame, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Count the rows observed, removed as spikes and imputed for each screened item.

    Imputed rows use the item's mean volume, so their share of the volume equals their share of
    the rows.
    """
    liquid_quotes = _get_quotes_with_activity(prices).where(
        screen.is_liquid(rules.min_traded)
    )
    stats, required_count = _aggregate_outlier_removal_stats(liquid_quotes, rules)
    items, hours = stats.where(col("longest_kept") >= required_count)
    periods = hours.count()
    imputed_count = periods - col("kept_count")
    return items.select(
        "item_id",
        col("quote_count").alias("observed_rows"),
        (col("quote_count") - col("kept_count")).alias("removed_rows"),
        imputed_count.alias("added_rows"),
        when(col("kept_volume") != 0, imputed_count / periods).alias(
            "added_volume_share"
        ),
    )


def cleaning_funnel(
    prices: DataFrame, catalog: DataFrame, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Count the rows, items and periods remaining after each cleaning stage.

    The filled and resampled panels are dense, so their sizes can be derived without building them.
    """
    (items, hours), required_count = _aggregate_outlier_removal_stats(
        _get_quotes_with_activity(prices), rules
    )
    match_all = lit(True)
    is_liquid = screen.is_liquid(rules.min_traded)
    is_covered = col("longest_liquid") >= required_count
    is_clean = col("longest_kept") >= required_count
    all_hours, liquid_hours, covered_hours, clean_hours, bucket_count = hours.agg(
        *[
            count_if(condition)
            for condition in (match_all, is_liquid, is_covered, is_clean)
        ],
        _count_buckets(when(is_clean, col("datetime")), rules.n_hours),
    ).first()

    named_count = count_if(is_clean & isnotnull("name"))
    stages = {
        "stored": (prices.agg(count("*")).scalar(), count_if(match_all), all_hours),
        "distinct": (_sum_if(match_all, "quote_count"), count_if(match_all), all_hours),
        "liquid": (
            _sum_if(is_liquid, "quote_count"),
            count_if(is_liquid),
            liquid_hours,
        ),
        "covered": (
            _sum_if(is_covered, "quote_count"),
            count_if(is_covered),
            covered_hours,
        ),
        "despiked": (_sum_if(is_clean, "kept_count"), count_if(is_clean), clean_hours),
        "filled": (count_if(is_clean) * clean_hours, count_if(is_clean), clean_hours),
        "resampled": (
            named_count * bucket_count,
            named_count,
            when(named_count > 0, bucket_count).otherwise(0),
        ),
    }
    rows = [
        struct(
            lit(stage).alias("stage"),
            lit(number).alias("stage_number"),
            row_count.alias("row_count"),
            item_count.alias("item_count"),
            lit(period_count).cast("bigint").alias("period_count"),
        )
        for number, (stage, (row_count, item_count, period_count)) in enumerate(
            stages.items()
        )
    ]
    funnel = screen.attach_names(items, catalog).agg(array(*rows).alias("stages"))
    return funnel.select(inline("stages"))


def _count_buckets(timestamp: Column, n_hours: int) -> Column:
    """Count the resampling buckets from the earliest to the latest ``timestamp``, inclusive."""
    origin = bucket_number(F.min(timestamp), DAY_HOURS) * DAY_HOURS
    first, last = (
        floor((bucket_number(agg_fn(timestamp)) - origin) / n_hours)
        for agg_fn in (F.min, F.max)
    )
    return coalesce(last - first + 1, lit(0))
