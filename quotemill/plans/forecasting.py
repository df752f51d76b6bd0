"""Jobs that forecast the cleaned prices and backtest the forecasts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import TimeLike
from quotemill.models.autoregressive import backtest_autoregressive
from quotemill.models.boosted_trees import backtest_boosted_trees
from quotemill.models.saved import FORECAST_SCHEMA, PriceModel
from quotemill.models.trend_seasonal import backtest_trend_seasonal
from quotemill.operators import backtest, clustering, ingest, point_in_time
from quotemill.operators.backtest import Folds, WalkForwardConfig
from quotemill.operators.explore import standardize
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.published import open_panel
from quotemill.operators.reshape import build_item_lookup
from quotemill.session import materialize, resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import publish

MODELS: dict[str, Callable[[Folds], DataFrame]] = {
    "trend_seasonal": backtest_trend_seasonal,
    "boosted_trees": backtest_boosted_trees,
    "deep_autoregressive": backtest_autoregressive,
}


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    min_train: int = 500,
    horizon: int = 7,
    lookback: int = 7,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """List the walk-forward folds with their training and test time ranges."""
    panel = open_panel(spark, data_dir, workdir, rules)
    return Folds(panel, WalkForwardConfig(min_train, horizon, lookback)).spans()


def backtest_forecasts(
    spark: SparkSession,
    data_dir: str,
    min_train: int = 500,
    horizon: int = 7,
    lookback: int = 7,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Backtest the trailing mean and return predicted and actual prices per item, fold and step."""
    panel = open_panel(spark, data_dir, workdir, rules)
    return backtest.backtest(
        Folds(panel, WalkForwardConfig(min_train, horizon, lookback))
    ).forecasts


def backtest_mape_by_step(
    spark: SparkSession,
    data_dir: str,
    min_train: int = 500,
    horizon: int = 7,
    lookback: int = 7,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compute the trailing-mean baseline's MAPE at each step of the forecast horizon."""
    panel = open_panel(spark, data_dir, workdir, rules)
    return backtest.backtest(
        Folds(panel, WalkForwardConfig(min_train, horizon, lookback))
    ).scores


def backtest_mape_by_item(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compute the trailing-mean baseline's MAPE per item to show where it does well or poorly."""
    panel = open_panel(spark, data_dir, workdir, rules)
    scores = backtest.mape_by_item(backtest.backtest(Folds(panel)).forecasts)
    return build_item_lookup(panel).join(scores, "item_id")


def backtest_mape_by_cluster(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compute the trailing-mean baseline's MAPE per DTW cluster and forecast step."""
    folds = Folds(open_panel(spark, data_dir, workdir, rules))
    centroids = clustering.read_centroids(Inputs(spark, data_dir).start_centroids())
    labels = clustering.compute_cluster_labels(standardize(folds.panel), centroids)
    return backtest.mape_by_cluster(backtest.backtest(folds).forecasts, labels)


def backtest_lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = (1, 4, 7, 28),
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Evaluate the trailing-mean baseline with several lookback windows on the same folds."""
    return backtest.lookback_sweep(
        Folds(open_panel(spark, data_dir, workdir, rules)), lookbacks
    )


def backtest_without_lookahead(
    spark: SparkSession, data_dir: str, rules: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Backtest the trailing mean, cleaning each fold using only the quotes before its cutoff."""
    prices = Inputs(spark, data_dir).prices()
    panel = open_panel(spark, data_dir, None, rules)
    return point_in_time.backtest_without_lookahead(prices, Folds(panel), rules)


def forecast_next_steps(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Forecast the steps after the end of the history and overwrite the published forecasts."""
    folds = Folds(open_panel(spark, data_dir, workdir, rules))
    forecasts = backtest.forecast_next_steps(folds, rules.n_hours)
    return publish(forecasts, f"{resolve_workdir(spark, workdir)}/forecasts")


def _run_model_backtest(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None,
    rules: CleaningConfig,
    name: str,
) -> DataFrame:
    """Backtest a model, publish per-step model and baseline errors, and return the forecasts."""
    folds = Folds(open_panel(spark, data_dir, workdir, rules))
    forecasts = materialize(MODELS[name](folds))
    scores = backtest.compare_with_baseline(forecasts, folds)
    publish(scores, f"{resolve_workdir(spark, workdir)}/{name}_scores")
    return forecasts


def forecast_trend_seasonal(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Backtest a per-item trend model with daily and weekly seasonality, and publish its scores."""
    return _run_model_backtest(spark, data_dir, workdir, rules, "trend_seasonal")


def forecast_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Backtest a gradient-boosted tree model trained on all items, and publish its scores."""
    return _run_model_backtest(spark, data_dir, workdir, rules, "boosted_trees")


def forecast_deep_autoregressive(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Backtest a neural network that predicts a median and 80% interval, and publish its scores."""
    return _run_model_backtest(spark, data_dir, workdir, rules, "deep_autoregressive")


def forecast_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    retrain: bool = False,
    update: bool = True,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Train the model if needed, optionally update the store, and publish the model's forecasts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)
    model_path = f"{store.path}/price_model"
    if retrain or not PriceModel.load(spark, model_path):
        training_folds = Folds(open_panel(spark, data_dir, store.path, rules))
        if not training_folds.hours:
            return create_local_df(spark, FORECAST_SCHEMA)
        PriceModel.train(training_folds, rules).save(spark, model_path)

    if update:
        ingest.incremental_update(store, inputs.snapshots(), now)
    model = PriceModel.load(spark, model_path)
    inference_folds = Folds(open_panel(spark, data_dir, store.path, model.rules))
    return model.publish_forecasts(inference_folds, f"{store.path}/model_forecasts")
