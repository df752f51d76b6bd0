"""Tests for the forecasting models: holdout accuracy, look-ahead leakage and edge cases."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from quotemill.models import autoregressive
from quotemill.models.autoregressive import (
    AutoregressiveConfig,
    backtest_autoregressive,
)
from quotemill.models.boosted_trees import backtest_boosted_trees
from quotemill.models.network import Network
from quotemill.models.saved import PriceModel
from quotemill.models.trend_seasonal import backtest_trend_seasonal
from quotemill.operators.backtest import (
    Folds,
    WalkForwardConfig,
    backtest,
    compare_with_baseline,
)
from quotemill.operators.panel import CleaningConfig
from quotemill.session import materialize
from tests.builders import at, panel, collect_sorted_rows
from tests.compare import assert_same_frame

WALK_FORWARD = WalkForwardConfig(min_train=150, horizon=7, lookback=7)
STEPS = 164
FLAT, NEVER_PRICED, PRICED_ONCE, PRICED_LATE, ZERO = range(100, 105)

MODELS = {
    "trend": backtest_trend_seasonal,
    "trees": partial(backtest_boosted_trees, trees=3),
    "network": partial(backtest_autoregressive, model=AutoregressiveConfig(epochs=3)),
}


@pytest.fixture(scope="module")
def cyclic(spark):
    rng = np.random.default_rng(2)
    steps = np.arange(STEPS)

    def make_sine_wave(period):
        return 0.02 * np.sin(2 * np.pi * (steps / period + rng.random()))

    series = {
        item: list(
            10.0**item
            * (1 + make_sine_wave(4) + make_sine_wave(28) + rng.normal(0, 0.002, STEPS))
        )
        for item in range(8)
    }
    series |= {
        FLAT: [7.5] * STEPS,
        NEVER_PRICED: [None] * STEPS,
        PRICED_ONCE: [3.0] + [None] * (STEPS - 1),
        PRICED_LATE: [None] * 152 + [4.0] * (STEPS - 152),
        ZERO: [0.0] * STEPS,
    }
    return panel(spark, series, n_hours=6)


@pytest.mark.parametrize("name", MODELS)
def test_model_beats_baseline_without_lookahead(cyclic, name):
    folds = Folds(cyclic, WALK_FORWARD)
    forecasts_df = materialize(MODELS[name](folds))
    common_cols = ["item_id", "fold", "step", "datetime", "actual"]
    assert collect_sorted_rows(forecasts_df, *common_cols) == collect_sorted_rows(
        backtest(folds).forecasts, *common_cols
    )
    for score in compare_with_baseline(forecasts_df, folds).collect():
        assert score.mape < 0.7 * score.baseline_mape

    predictions = {row[:3]: row.predicted for row in forecasts_df.collect()}
    assert (
        predictions[NEVER_PRICED, 1, 0] is None
        and predictions[PRICED_LATE, 0, 6] is None
    )
    assert predictions[PRICED_LATE, 1, 0] == pytest.approx(4, rel=0.05)
    assert predictions[FLAT, 0, 0] == pytest.approx(7.5, rel=0.05)
    assert np.isfinite(
        [value for value in predictions.values() if value is not None]
    ).all()

    future_multiplier = when(
        col("datetime") >= at(6 * WALK_FORWARD.min_train), 3
    ).otherwise(1)
    perturbed_df = cyclic.withColumns(
        {c: col(c) * future_multiplier for c in ("price", "margin", "volume")}
    )
    first_fold_df = MODELS[name](Folds(perturbed_df, WALK_FORWARD)).where("fold = 0")
    assert_same_frame(
        first_fold_df.drop("actual"), forecasts_df.where("fold = 0").drop("actual")
    )


def test_network_beats_baseline_with_single_large_shard(cyclic, monkeypatch):
    monkeypatch.setattr(autoregressive, "_MIN_SHARDS", 1)
    replicated_ids = explode(sequence(col("item_id"), lit(40_000), lit(1000)))
    folds = Folds(cyclic.withColumn("item_id", replicated_ids), WALK_FORWARD)
    for score in compare_with_baseline(MODELS["network"](folds), folds).collect():
        assert score.mape < 0.7 * score.baseline_mape


def test_saved_model_matches_backtest_and_publishes_idempotently(
    spark, cyclic, tmp_path
):
    train_folds = Folds(cyclic.where(col("datetime") < at(6 * WALK_FORWARD.min_train)))
    PriceModel.train(
        train_folds, CleaningConfig(), AutoregressiveConfig(epochs=3)
    ).save(spark, f"{tmp_path}/model")
    model = PriceModel.load(spark, f"{tmp_path}/model")
    for _ in range(2):
        forecasts_df = model.publish_forecasts(Folds(cyclic), f"{tmp_path}/forecasts")
    counts = collect_sorted_rows(forecasts_df.groupBy("origin").count())
    assert counts == [(6 * position, 13 * 7) for position in (150, 157, STEPS)]
    historical_df = forecasts_df.where(col("origin") < at(6 * STEPS)).drop("origin")
    assert_same_frame(
        historical_df, MODELS["network"](Folds(cyclic, WALK_FORWARD)).drop("fold")
    )


def test_trend_model_fits_each_item_independently(cyclic):
    full_fit_df = backtest_trend_seasonal(Folds(cyclic, WALK_FORWARD)).where(
        f"item_id IN (3, {PRICED_ONCE})"
    )
    subset_fit_df = backtest_trend_seasonal(
        Folds(cyclic.where(f"item_id IN (3, {PRICED_ONCE})"), WALK_FORWARD)
    )
    assert collect_sorted_rows(subset_fit_df) == collect_sorted_rows(full_fit_df)
    assert set(
        collect_sorted_rows(
            subset_fit_df.where(f"item_id = {PRICED_ONCE}"), "predicted"
        )
    ) == {(3,)}


def test_rejects_panel_with_missing_rows(spark):
    sparse_df = panel(spark, {1: [1.0, 2.0, 3.0], 2: [1.0]})
    with pytest.raises(Exception, match="a row for every item and datetime"):
        backtest_trend_seasonal(Folds(sparse_df, WalkForwardConfig(1, 1, 1)))


@pytest.mark.parametrize("name", MODELS)
def test_insufficient_history_returns_no_forecasts(spark, name):
    assert MODELS[name](Folds(panel(spark, {1: [1.0, 2.0]}), WALK_FORWARD)).isEmpty()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.random(3, [4, 3], seed=0)
    weights = rng.normal(0, 0.5, len(network.weights))
    inputs = rng.normal(size=(20, 3))
    targets = rng.normal(size=20)

    def compute_loss(delta):
        center, scale = Network(network.widths, weights + delta).predict(inputs)
        return np.mean(np.log(scale) + np.abs(targets - center) / scale)

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    gradient = Network(network.widths, weights).gradient(inputs, targets)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)
