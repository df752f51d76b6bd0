"""Backtest the baseline using only data available at each fold's cutoff, including for cleaning.

Cleaning the store separately for every fold would cost a shuffle and a sort per fold. However, a
row's price change doesn't depend on later rows; only the statistics behind its z-score do, and
expanding windows provide those at every cutoff. A single pass therefore reduces each item to its
per-fold statistics and the few rows whose treatment can differ between folds, and each fold is
computed from that record. Only tables with one row per fold are broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from quotemill.functions import clock, measures
from quotemill.operators import screen, spikes
from quotemill.operators.backtest import Folds, forecast_vs_actual
from quotemill.operators.panel import CleaningConfig
from quotemill.session import materialize


def backtest_without_lookahead(
    prices: DataFrame, folds: Folds, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Backtest the baseline, using only pre-cutoff quotes to screen, detect spikes and impute.

    ``folds`` must come from the clean panel of ``prices``, which also supplies the actual prices.
    An item has rows only for the folds in which it would have passed the screens.
    """
    clock.check_divides_day(rules.n_hours)
    first_bucket = folds.hours[0] // rules.n_hours if folds.hours else 0
    cutoffs = range(
        first_bucket + folds.cuts.start, first_bucket + folds.cuts.stop, folds.cuts.step
    )
    lookback = folds.sizes.lookback

    records = materialize(
        _build_item_records(
            _with_fold_states(prices, cutoffs, rules), cutoffs, lookback, rules
        )
    )
    totals = materialize(
        _aggregate_fold_totals(
            _filter_covered_by_fold(records, rules), cutoffs, lookback, rules
        )
    )
    predictions = _compute_lookback_means(totals).withColumn("screened_in", lit(True))
    return (
        forecast_vs_actual(predictions, folds).where("screened_in").drop("screened_in")
    )


def _with_fold_states(
    prices: DataFrame, cutoffs: range, rules: CleaningConfig
) -> DataFrame:
    """Tag each quote with the ``first_fold`` it is available in. ``cutoffs`` are bucket numbers.

    The last quote before a cutoff also carries the item's ``state`` as of then, if it is liquid.
    """
    bucket = clock.bucket_number("datetime", rules.n_hours)
    first_fold = greatest(
        floor((bucket - cutoffs.start) / cutoffs.step).cast("int") + 1, lit(0)
    )
    quotes = screen.distinct_quotes(prices).select(
        "item_id",
        "datetime",
        first_fold.alias("first_fold"),
        measures.mid_price().alias("price"),
        measures.traded_value().alias("traded"),
    )
    expanding_window = measures.item_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "last_fold": lead("first_fold", default=len(cutoffs)).over(
            measures.item_time_window()
        )
        - 1,
        "quote_count": count("*").over(expanding_window),
        "mean_traded": avg("traded").over(expanding_window),
        "moments": spikes.change_moments(expanding_window),
    }
    folds = sequence("first_fold", "last_fold").alias("folds")
    state = when(
        (col("first_fold") <= col("last_fold")) & screen.is_liquid(rules.min_traded),
        struct(folds, "quote_count", "moments"),
    )
    available_quotes = quotes.where(col("first_fold") < len(cutoffs))
    return (
        spikes.price_change(available_quotes)
        .withColumns(window_cols)
        .withColumn("state", state)
    )


def _build_item_records(
    quotes: DataFrame, cutoffs: range, lookback: int, rules: CleaningConfig
) -> DataFrame:
    """Build one row per item that is liquid in any fold. The time range bounds the array sizes.

    A quote is stored in ``notable`` if it falls in a lookback window or is near or above the spike
    threshold in any fold. All other quotes contribute equally to every fold, so totals are enough.
    """
    near_spike_threshold = spikes.price_change_at_zscore(
        rules.spike_threshold - 0.1, col("state.moments")
    )
    is_recent = (
        clock.bucket_number("datetime", rules.n_hours) >= cutoffs.start - lookback
    )
    is_fold_dependent = is_recent | (col("price_change") > col("limit"))
    quote_struct = struct("datetime", "first_fold", "price", "price_change")
    return (
        quotes.withColumn(
            "limit", F.min(near_spike_threshold).over(measures.item_history_window())
        )
        .where(col("limit").isNotNull())
        .groupBy("item_id")
        .agg(
            collect_list("state").alias("states"),
            collect_list(struct("datetime", "first_fold")).alias("hours"),
            collect_list(when(is_fold_dependent, quote_struct)).alias("notable"),
            F.sum(when(~is_fold_dependent, col("price"))).alias("price_sum"),
            count(when(~is_fold_dependent, col("price"))).alias("price_count"),
        )
    )


def _filter_covered_by_fold(records: DataFrame, rules: CleaningConfig) -> DataFrame:
    """Return a record with its ``state`` for each ``fold`` where the item passes both screens."""
    required_count = screen.required_count(count_distinct("datetime"), rules.coverage)
    coverage_thresholds = (
        records.select(flatten("states.folds").alias("folds"), inline("hours"))
        .distinct()
        .withColumn("fold", explode("folds"))
        .where(col("first_fold") <= col("fold"))
        .groupBy("fold")
        .agg(required_count.alias("required_count"))
    )
    return (
        records.withColumn("state", explode("states"))
        .withColumn("fold", explode("state.folds"))
        .join(broadcast(coverage_thresholds), "fold")
        .where(col("state.quote_count") >= col("required_count"))
    )


def _aggregate_fold_totals(
    covered: DataFrame, cutoffs: range, lookback: int, rules: CleaningConfig
) -> DataFrame:
    """Aggregate pre-cutoff prices per fold and item, excluding spikes.

    There is one row for each ``bucket`` in the lookback window. Older prices have a null bucket.
    """
    bucket = clock.bucket_number("datetime", rules.n_hours)
    zscore = spikes.zscore_from_moments(col("state.moments"))
    in_lookback = bucket >= cutoffs.start + col("fold") * cutoffs.step - lookback
    fold_dependent_totals = (
        covered.select("item_id", "fold", "state", inline("notable"))
        .where(col("first_fold") <= col("fold"))
        .where(~measures.exceeds(zscore, rules.spike_threshold))
        .groupBy("item_id", "fold", when(in_lookback, bucket).alias("bucket"))
        .agg(
            F.sum("price").alias("price_sum"),
            count("price").alias("price_count"),
            bit_or(clock.hour_bit("datetime", rules.n_hours)).alias("kept"),
        )
    )
    shared_totals = covered.select("item_id", "fold", "price_sum", "price_count")
    return fold_dependent_totals.unionByName(shared_totals, allowMissingColumns=True)


def _compute_lookback_means(totals: DataFrame) -> DataFrame:
    """Compute the mean price over the imputed lookback buckets, per fold and item.

    Missing hours are imputed with the item's mean, so a bucket equals that mean plus the summed
    deviations of its observed prices, divided by the number of market hours in the bucket.
    """
    market_hours = (
        totals.where(col("bucket").isNotNull())
        .groupBy("fold", "bucket")
        .agg(bit_count(bit_or("kept")).alias("hours"))
        .groupBy("fold")
        .agg(map_from_entries(collect_list(struct("bucket", "hours"))).alias("market"))
    )

    def average_over_buckets(total_col: str) -> Column:
        per_hour = col(total_col) / try_element_at("market", col("bucket"))
        return coalesce(F.sum(per_hour), lit(0.0)) / F.max(
            array_size(map_keys("market"))
        )

    item_mean = try_divide(F.sum("price_sum"), F.sum("price_count"))
    predicted = (
        average_over_buckets("price_sum")
        + (1 - average_over_buckets("price_count")) * item_mean
    )
    return (
        totals.join(broadcast(market_hours), "fold", "left")
        .groupBy("item_id", "fold")
        .agg(predicted.alias("predicted"))
    )
