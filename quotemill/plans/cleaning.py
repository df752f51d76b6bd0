"""Jobs that screen, despike, impute and resample stored prices, and report on data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import TimeLike
from quotemill.operators import gaps, ingest, reports, screen, spikes
from quotemill.operators.panel import (
    CleaningConfig,
    clean_panel,
    screen_and_remove_outliers,
)
from quotemill.operators.resample import resample
from quotemill.schemas import ACTIVITY_COLUMNS, QUOTE_KEY
from quotemill.session import resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import publish


def preprocess_panel(
    spark: SparkSession,
    data_dir: str,
    n_hours: int = 6,
    min_traded: float = screen.MIN_TRADED,
    coverage: float = screen.COVERAGE,
) -> DataFrame:
    """Build the clean panel of named items: screen, remove outliers, impute and resample."""
    inputs = Inputs(spark, data_dir)
    return clean_panel(
        inputs.prices(), inputs.catalog(), CleaningConfig(n_hours, min_traded, coverage)
    )


def update_and_preprocess(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    update: bool = True,
    n_hours: int = 6,
) -> DataFrame:
    """Incrementally ingest landed payloads, then build the clean panel from the full store."""
    inputs = Inputs(spark, data_dir)
    config = CleaningConfig(n_hours)
    store = inputs.as_store(workdir)
    if update:
        ingest.incremental_update(store, inputs.snapshots(), now)
    return clean_panel(store.prices.read(), store.catalog.read(), config)


def load_prices(
    spark: SparkSession,
    data_dir: str,
    min_traded: float = screen.MIN_TRADED,
    coverage: float = screen.COVERAGE,
) -> DataFrame:
    """Load hourly price, margin and volume for liquid items with sufficient coverage."""
    inputs = Inputs(spark, data_dir)
    panel = screen.build_screened_panel(inputs.prices(), min_traded, coverage)
    return screen.attach_names(panel, inputs.catalog())


def flag_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = spikes.REVIEW_THRESHOLD
) -> DataFrame:
    """Compute per-item z-scores of hourly price changes and flag extreme increases."""
    panel = screen.build_screened_panel(Inputs(spark, data_dir).prices())
    return spikes.flag_anomalies(panel.select(*QUOTE_KEY, "price"), threshold)


def remove_outliers(
    spark: SparkSession, data_dir: str, threshold: float = spikes.SPIKE_THRESHOLD
) -> DataFrame:
    """Return the screened hourly panel with upward price spikes removed."""
    inputs = Inputs(spark, data_dir)
    despiked = spikes.remove_outliers(
        screen.build_screened_panel(inputs.prices()), threshold
    )
    return screen.attach_names(despiked, inputs.catalog())


def remove_outliers_in_rounds(
    spark: SparkSession, data_dir: str, workdir: str | None = None, max_passes: int = 5
) -> DataFrame:
    """Remove spikes iteratively, write the despiked panel and return the rows removed per pass."""
    inputs = Inputs(spark, data_dir)
    panel = screen.build_screened_panel(inputs.prices())
    remaining, removed = spikes.remove_outliers_iteratively(
        panel, max_passes=max_passes
    )
    output_path = f"{resolve_workdir(spark, workdir)}/despiked_panel"
    publish(screen.attach_names(remaining, inputs.catalog()), output_path)
    return screen.attach_names(removed.drop("margin", "volume"), inputs.catalog())


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the despiked hourly panel, imputing missing values with each item's mean."""
    inputs = Inputs(spark, data_dir)
    despiked = screen_and_remove_outliers(inputs.prices())
    return screen.attach_names(gaps.fill_missing(despiked), inputs.catalog())


def resample_sparse(spark: SparkSession, data_dir: str, n_hours: int = 7) -> DataFrame:
    """Resample the quotes of all named items without screening or imputation."""
    inputs = Inputs(spark, data_dir)
    panel = screen.compute_price_metrics(screen.distinct_quotes(inputs.prices()))
    return resample(panel, inputs.catalog(), n_hours)


def item_screen_report(
    spark: SparkSession,
    data_dir: str,
    min_traded: float = screen.MIN_TRADED,
    coverage: float = screen.COVERAGE,
) -> DataFrame:
    """Report why each item passes or fails the liquidity and coverage screens."""
    inputs = Inputs(spark, data_dir)
    config = CleaningConfig(min_traded=min_traded, coverage=coverage)
    return screen.attach_names(
        reports.item_screen_report(inputs.prices(), config), inputs.catalog()
    )


def screen_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (1_000_000, 10_000_000, 100_000_000),
    coverage_percents: Sequence[int] = (50, 90, 95),
) -> DataFrame:
    """Count the items and rows retained for each pair of liquidity and coverage thresholds."""
    prices = Inputs(spark, data_dir).prices()
    return reports.screen_threshold_sweep(prices, thresholds, coverage_percents)


def item_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive market hours in which a liquid item has no quote."""
    quotes = screen.distinct_quotes(
        Inputs(spark, data_dir).prices().select(ACTIVITY_COLUMNS)
    )
    return gaps.gap_runs(screen.liquid_items(quotes))


def market_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spikes per hour to distinguish market-wide shocks from isolated bad quotes."""
    return reports.market_spike_hours(
        screen.build_screened_panel(Inputs(spark, data_dir).prices())
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each item's history was observed, removed and imputed."""
    inputs = Inputs(spark, data_dir)
    return screen.attach_names(
        reports.imputation_report(inputs.prices()), inputs.catalog()
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, items and periods remaining after each cleaning stage."""
    inputs = Inputs(spark, data_dir)
    return reports.cleaning_funnel(inputs.prices(), inputs.catalog())
