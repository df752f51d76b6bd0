"""Build the clean panel: screen the items, remove spikes, fill gaps and resample.

The result is defined as ``resample(fill_missing(remove_outliers(build_screened_panel(prices))))``.
That pipeline scans the hourly rows three times, because the coverage screen and the gap fill each
need the market-wide set of hours first. For bucket widths that divide the day, one scan is enough:

1. Aggregate each liquid item to sums and counts per bucket, with a bitmask of its observed hours.
2. OR the bitmasks together to get the market-wide hours, first for coverage and then for filling.
3. Impute on the aggregates: for a bucket missing ``n`` hours, add ``n`` times the item's mean.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_zip_with,
    str_to_map,
    struct,
    try_divide,
    when,
)

from quotemill.functions import clock
from quotemill.operators import screen, spikes
from quotemill.operators.gaps import fill_missing, with_fill_context
from quotemill.operators.hours import period_count
from quotemill.operators.resample import resample
from quotemill.schemas import PANEL_MEASURES, QUOTE_KEY
from quotemill.session import materialize


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters for screening, spike removal and resampling."""

    n_hours: int = 6
    min_traded: float = screen.MIN_TRADED
    coverage: float = screen.COVERAGE
    spike_threshold: float = spikes.SPIKE_THRESHOLD

    def __post_init__(self) -> None:
        clock.check_bucket_width(self.n_hours)
        if self.spike_threshold < 0:
            raise ValueError(
                f"The spike threshold can't be negative: {self.spike_threshold}"
            )


def clean_panel(
    prices: DataFrame, catalog: DataFrame, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return one row per screened, named item and bucket, over the market's full time range."""
    if clock.DAY_HOURS % rules.n_hours:
        return clean_panel_stepwise(prices, catalog, rules)

    items = materialize(screen.attach_names(_summarize_items(prices, rules), catalog))
    periods = lit(sum(_count_hours_per_bucket(items, "quoted").values()))
    covered = items.where(
        col("quote_count") >= screen.required_count(periods, rules.coverage)
    )
    market_hours = _count_hours_per_bucket(covered, "kept")
    return _build_imputed_buckets(
        covered.where(col("name").isNotNull()), market_hours, rules.n_hours
    )


def clean_panel_stepwise(
    prices: DataFrame, catalog: DataFrame, rules: CleaningConfig
) -> DataFrame:
    """Build the clean panel one stage at a time. Supports any bucket width."""
    return resample(
        fill_missing(screen_and_remove_outliers(prices, rules)), catalog, rules.n_hours
    )


def screen_and_remove_outliers(
    prices: DataFrame, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Compute ``remove_outliers(build_screened_panel(prices))`` plus fill context in a single sort.

    The coverage screen keeps or drops whole items, so it can run after all window functions.
    """
    quotes = screen.with_activity(screen.distinct_quotes(prices))
    liquid_quotes = screen.compute_price_metrics(
        quotes.where(screen.is_liquid(rules.min_traded))
    )
    is_inlier = (~spikes.is_spike(rules.spike_threshold)).alias("kept")
    scored = spikes.price_change_zscore(liquid_quotes)
    projected = scored.select(*QUOTE_KEY, *PANEL_MEASURES, "quote_count", is_inlier)
    rows = materialize(with_fill_context(projected, col("kept")))
    required_count = screen.required_count(
        lit(period_count(rows).first()[0]), rules.coverage
    )
    covered = rows.where(col("quote_count") >= required_count)
    return covered.where("kept").drop("quote_count", "kept")


def _summarize_items(prices: DataFrame, rules: CleaningConfig) -> DataFrame:
    """Return one row per liquid item with its quote count, means and a map of totals by bucket."""
    liquid_quotes = screen.liquid_items(
        screen.distinct_quotes(prices), rules.min_traded
    )
    is_inlier = ~spikes.is_spike(rules.spike_threshold)
    hour_bit = clock.hour_bit("datetime", rules.n_hours)
    rows = spikes.price_change_zscore(
        screen.compute_price_metrics(liquid_quotes)
    ).select(
        "item_id",
        clock.bucket_number("datetime", rules.n_hours).alias("bucket"),
        hour_bit.alias("quoted"),
        when(is_inlier, hour_bit).otherwise(0).alias("kept"),
        *[when(is_inlier, col(name)).alias(name) for name in PANEL_MEASURES],
    )
    agg_exprs = {"quoted": bit_or("quoted"), "kept": bit_or("kept")}
    for name in PANEL_MEASURES:
        agg_exprs |= {f"{name}_sum": F.sum(name), f"{name}_count": count(name)}
    buckets = rows.groupBy("item_id", "bucket").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    return buckets.groupBy("item_id").agg(
        F.sum(bit_count("quoted")).alias("quote_count"),
        when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias("flat_price"),
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in PANEL_MEASURES
        ],
        map_from_entries(collect_list(struct("bucket", struct(*agg_exprs)))).alias(
            "buckets"
        ),
    )


def _count_hours_per_bucket(items: DataFrame, mask_field: str) -> dict[int, int]:
    """Count distinct hours per bucket across items. The time range bounds the collected rows."""
    counts = (
        items.select(explode("buckets").alias("bucket", "totals"))
        .groupBy("bucket")
        .agg(bit_count(bit_or(col("totals")[mask_field])))
    )
    return {bucket: hours for bucket, hours in counts.collect() if hours}


def _build_imputed_buckets(
    items: DataFrame, market_hours: dict[int, int], n_hours: int
) -> DataFrame:
    """Expand item summaries to all market buckets, imputing missing hours with the item's mean."""
    bucket_range = range(
        min(market_hours, default=0), max(market_hours, default=-1) + 1
    )
    serialized_hours = ",".join(
        f"{bucket}:{market_hours.get(bucket, 0)}" for bucket in bucket_range
    )
    hours_map = str_to_map(lit(serialized_hours or None)).cast("map<bigint,int>")
    zipped_buckets = map_zip_with(
        hours_map,
        "buckets",
        lambda _, hours, totals: struct(hours.alias("hours"), totals.alias("own")),
    )
    hours = col("cell.hours")
    totals = col("cell.own")

    def compute_imputed_sum(name: str) -> Column:
        missing_hours = hours - coalesce(totals[f"{name}_count"], lit(0))
        return coalesce(totals[f"{name}_sum"], lit(0.0)) + missing_hours * col(
            f"mean_{name}"
        )

    return (
        items.select("*", explode(zipped_buckets).alias("bucket", "cell"))
        .where(hours.isNotNull())
        .select(
            "item_id",
            "name",
            clock.bucket_time(col("bucket"), n_hours).alias("datetime"),
            # Use a constant price directly so that floating-point error can't introduce variance.
            when(
                hours > 0, coalesce("flat_price", compute_imputed_sum("price") / hours)
            ).alias("price"),
            try_divide(compute_imputed_sum("margin"), hours).alias("margin"),
            coalesce(compute_imputed_sum("volume"), lit(0.0)).alias("volume"),
        )
    )
