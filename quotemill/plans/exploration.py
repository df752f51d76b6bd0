"""Jobs that scale, reshape, sample and summarize prices for analysis."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import explore, reshape, screen, sketches
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.published import open_panel
from quotemill.plans import cleaning
from quotemill.schemas import QUOTE_KEY
from quotemill.session import materialize, resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import publish


def _load_clean_prices(
    spark: SparkSession, data_dir: str, workdir: str | None, rules: CleaningConfig
) -> DataFrame:
    return open_panel(spark, data_dir, workdir, rules).drop("margin", "volume")


def _prepare_matrix_inputs(
    spark: SparkSession, data_dir: str, workdir: str | None, rules: CleaningConfig
) -> tuple[DataFrame, DataFrame]:
    scaled_prices = materialize(standardize_prices(spark, data_dir, workdir, rules))
    header_path = f"{resolve_workdir(spark, workdir)}/matrix_header"
    return scaled_prices, publish(reshape.matrix_header(scaled_prices), header_path)


def price_band(
    spark: SparkSession, data_dir: str, item_id: int | None = None
) -> DataFrame:
    """Return hourly prices with a +/- margin band for charting, for one item or all items."""
    return explore.price_band(cleaning.load_prices(spark, data_dir), item_id)


def price_change_histogram(
    spark: SparkSession, data_dir: str, bins: int = 500
) -> DataFrame:
    """Compute an equal-width histogram of hourly price changes for each screened item."""
    panel = screen.build_screened_panel(Inputs(spark, data_dir).prices())
    return explore.price_change_histogram(panel, bins)


def standardize_prices(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Scale each item's clean prices to zero mean and unit variance so shapes are comparable."""
    return explore.standardize(_load_clean_prices(spark, data_dir, workdir, rules))


def minmax_scale_prices(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Min-max scale each item's clean prices to [0, 1]."""
    return explore.minmax_scale(_load_clean_prices(spark, data_dir, workdir, rules))


def series_vectors(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return each item's standardized prices as a feature vector for clustering."""
    return reshape.build_series_vectors(
        standardize_prices(spark, data_dir, workdir, rules)
    )


def pivot_wide(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return the time-by-item matrix of standardized prices, and write its header as a table."""
    return reshape.pivot_wide(*_prepare_matrix_inputs(spark, data_dir, workdir, rules))


def matrix_blocks(
    spark: SparkSession,
    data_dir: str,
    width: int = reshape.BLOCK_WIDTH,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return the time-by-item matrix in blocks of items to keep row size bounded."""
    return reshape.build_matrix_blocks(
        *_prepare_matrix_inputs(spark, data_dir, workdir, rules), width
    )


def sample_items(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    seed: int = explore.SEED,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return the full standardized series for a deterministic sample of items."""
    panel = _load_clean_prices(spark, data_dir, workdir, rules)
    return explore.standardize(explore.sample_items(panel, size, seed))


def approx_price_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of market-wide relative price changes."""
    prices = (
        Inputs(spark, data_dir)
        .prices()
        .select(*QUOTE_KEY, "avg_high_price", "avg_low_price")
    )
    return sketches.price_change_quantiles(screen.distinct_quotes(prices))


def approx_traded_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every percentile of hourly traded value, to help choose a liquidity threshold."""
    return sketches.traded_value_quantiles(Inputs(spark, data_dir).prices())


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative counts of distinct traded items."""
    return sketches.estimate_active_items(Inputs(spark, data_dir).prices())
