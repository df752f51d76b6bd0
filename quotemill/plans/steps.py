"""Jobs that return the intermediate result of a single pipeline step for inspection or export."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import (
    backtest,
    cluster_reports,
    explore,
    gaps,
    hours,
    reshape,
    screen,
    spikes,
)
from quotemill.operators.panel import screen_and_remove_outliers
from quotemill.plans import cleaning, shapes
from quotemill.schemas import ACTIVITY_COLUMNS, QUOTE_KEY
from quotemill.sources import payloads
from quotemill.sources.inputs import Inputs
from quotemill.sources.legacy import normalize_types


def _load_distinct_quotes(
    spark: SparkSession, data_dir: str, columns: list[str] | str = "*"
) -> DataFrame:
    return screen.distinct_quotes(scan_prices(spark, data_dir).select(columns))


def _load_screened_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.build_screened_panel(scan_prices(spark, data_dir))


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stored quotes, including duplicates."""
    return Inputs(spark, data_dir).prices()


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item catalog."""
    return Inputs(spark, data_dir).catalog()


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored, landed and legacy quotes; `snapshot_id` or `row_id` identifies the source."""
    inputs = Inputs(spark, data_dir)
    landed = payloads.get_first_fetched_quotes(
        payloads.explode_snapshot_entries(inputs.snapshots())
    )
    legacy = normalize_types(inputs.legacy_prices()).accepted
    return payloads.union_snapshots(inputs.prices(), landed, legacy)


def drop_incomplete_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stored quotes where all four measures are non-null."""
    return payloads.drop_incomplete_quotes(scan_prices(spark, data_dir)).distinct()


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct hours that have stored quotes."""
    return hours.distinct_periods(scan_prices(spark, data_dir))


def avg_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly traded value per item, as used by the liquidity filter."""
    return screen.compute_item_activity(
        _load_distinct_quotes(spark, data_dir, ACTIVITY_COLUMNS)
    ).drop("quote_count")


def item_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of quoted hours per item, as used by the coverage filter."""
    counts = (
        _load_distinct_quotes(spark, data_dir, QUOTE_KEY).groupBy("item_id").count()
    )
    return counts.withColumnRenamed("count", "quote_count")


def liquid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that pass the liquidity filter."""
    return screen.liquid_items(_load_distinct_quotes(spark, data_dir))


def period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hours with a quote for any liquid item (the coverage denominator)."""
    return hours.period_count(
        screen.liquid_items(_load_distinct_quotes(spark, data_dir, ACTIVITY_COLUMNS))
    )


def covered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that pass the liquidity and coverage filters, with their four measures."""
    return screen.filter_covered_items(liquid_items(spark, data_dir))


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stored quotes joined with item names."""
    return screen.attach_names(
        _load_distinct_quotes(spark, data_dir), scan_items(spark, data_dir)
    )


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price, margin and volume for all items, without screening."""
    return screen.compute_price_metrics(scan_prices(spark, data_dir).distinct())


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screened price with its change from the item's previous row."""
    return spikes.price_change(
        _load_screened_panel(spark, data_dir).select(*QUOTE_KEY, "price")
    )


def item_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid of (item, hour) pairs for the gap-filled panel."""
    return gaps.item_time_grid(screen_and_remove_outliers(scan_prices(spark, data_dir)))


def densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel after outlier removal, with null measures for each missing item-hour."""
    return gaps.densify(screen_and_remove_outliers(scan_prices(spark, data_dir)))


def impute_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null measures in the screened panel with the item's mean, without adding rows."""
    return gaps.impute_item_mean(_load_screened_panel(spark, data_dir))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned panel sorted by item and time for export."""
    return explore.sort_series(cleaning.preprocess_panel(spark, data_dir))


def first_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first `n` rows of the screened hourly panel."""
    return explore.first_n(cleaning.load_prices(spark, data_dir), n)


def item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table of the item IDs and names in the cleaned panel."""
    return reshape.build_item_lookup(cleaning.preprocess_panel(spark, data_dir))


def sorted_distinct(
    spark: SparkSession, data_dir: str, column: str = "name"
) -> DataFrame:
    """Return the sorted distinct values of a column in the cleaned panel."""
    return explore.sorted_distinct(cleaning.preprocess_panel(spark, data_dir), column)


def sample_per_cluster(spark: SparkSession, data_dir: str, size: int = 7) -> DataFrame:
    """Sample up to `size` items from each DTW cluster."""
    return cluster_reports.sample_per_cluster(shapes.dtw_assign(spark, data_dir), size)


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices in each backtest fold's lookback (negative steps) and test windows."""
    folds = backtest.Folds(cleaning.preprocess_panel(spark, data_dir))
    fold_prices = folds.rows(range(-folds.sizes.lookback, folds.sizes.horizon))
    return fold_prices.select("item_id", "fold", "step", "datetime", "price")


def trailing_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing-mean baseline's prediction for each item and backtest fold."""
    folds = backtest.Folds(cleaning.preprocess_panel(spark, data_dir))
    return backtest.trailing_mean_forecast(folds)
