"""Jobs that publish the clean panel once and reuse it for downstream analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.functions.clock import TimeLike
from quotemill.operators import backtest, cluster_reports, clustering, ingest
from quotemill.operators.distribute import ensure_min_partitions
from quotemill.operators.explore import standardize
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.published import get_or_build_panel
from quotemill.operators.reshape import build_series_vectors
from quotemill.session import resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import publish

# Configs for a daily overview and detailed analysis, with looser thresholds than the dashboard's.
OVERVIEW = CleaningConfig(n_hours=24, min_traded=1_000_000, coverage=0.9)
STUDY = CleaningConfig(n_hours=4, min_traded=1_000_000, coverage=0.9)


def publish_clean_panel(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Request the panel, the overview and the panel again, then the panel after a store update."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)

    def request_panel(call_number: int, config: CleaningConfig) -> DataFrame:
        panel, _, was_built = get_or_build_panel(inputs, store.path, config)
        return panel.select(
            lit(call_number).alias("call_number"),
            lit(config.n_hours).alias("n_hours"),
            lit("built" if was_built else "reused").alias("outcome"),
            "*",
        )

    results = [
        request_panel(1, rules),
        request_panel(2, OVERVIEW),
        request_panel(3, rules),
    ]
    ingest.incremental_update(store, inputs.snapshots(), now)
    return reduce(DataFrame.union, [*results, request_panel(4, rules)])


def analyze_published_panel(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = STUDY,
) -> DataFrame:
    """Cluster, backtest and forecast items from one panel; write cluster sizes and MAPE by step."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_workdir(spark, workdir)
    panel, items, _ = get_or_build_panel(inputs, output_dir, rules)

    series = ensure_min_partitions(build_series_vectors(standardize(panel)))
    fit = clustering.dtw_kmeans(
        series, clustering.read_centroids(inputs.start_centroids())
    )
    publish(cluster_reports.cluster_sizes(fit.labeled), f"{output_dir}/cluster_sizes")

    folds = backtest.Folds(panel)
    forecasts, mape_by_step = backtest.backtest(folds)
    publish(mape_by_step, f"{output_dir}/mape_by_step")
    next_forecasts = backtest.forecast_next_steps(folds, rules.n_hours).where(
        col("step") == 0
    )
    next_forecasts = next_forecasts.select(
        "item_id",
        col("datetime").alias("next_datetime"),
        col("predicted").alias("next_price"),
    )
    return (
        items.join(
            fit.labeled.select("item_id", "cluster", "distance"), "item_id", "left"
        )
        .join(backtest.mape_by_item(forecasts).drop("max_error"), "item_id", "left")
        .join(next_forecasts, "item_id")
        .fillna({"pair_count": 0})
    )
