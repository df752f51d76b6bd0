"""Tests for walk-forward folds, the trailing-mean baseline and its error metrics."""

import random
import sys

import pytest
from pyspark.sql.functions import avg, col, when

from quotemill.operators import backtest
from quotemill.operators.backtest import Folds, WalkForwardConfig
from quotemill.operators.panel import CleaningConfig, clean_panel
from quotemill.operators.point_in_time import backtest_without_lookahead
from tests.builders import (
    at,
    catalog,
    make_df,
    panel,
    prices,
    quote,
    collect_sorted_rows,
)

SMALL_WALK_FORWARD = WalkForwardConfig(min_train=4, horizon=2, lookback=2)
RISING_PRICES = [10.0 * step for step in range(1, 10)]


@pytest.mark.parametrize(
    ("steps", "fold_count"), [(0, 0), (506, 0), (507, 1), (520, 2)]
)
def test_incomplete_test_window_produces_no_fold(spark, steps, fold_count):
    folds = Folds(panel(spark, {1: [1.0] * steps}))
    assert folds.spans().count() == fold_count
    assert backtest.backtest(folds).forecasts.count() == 7 * fold_count


def test_folds_use_expanding_training_window(spark):
    folds = Folds(
        panel(spark, {1: RISING_PRICES, 2: [None] * 9}, n_hours=6), SMALL_WALK_FORWARD
    )
    assert collect_sorted_rows(folds.spans()) == [
        (0, 0, 12, 18, 24, 30, 8, 4),
        (1, 0, 24, 30, 36, 42, 12, 4),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        WalkForwardConfig(horizon=0)


def test_baseline_is_recomputed_for_each_fold(spark):
    forecasts, scores = backtest.backtest(
        Folds(panel(spark, {1: RISING_PRICES}), SMALL_WALK_FORWARD)
    )
    assert collect_sorted_rows(forecasts) == [
        (1, 0, 0, 4, 35, 50),
        (1, 0, 1, 5, 35, 60),
        (1, 1, 0, 6, 55, 70),
        (1, 1, 1, 7, 55, 80),
    ]
    mapes = [mape for _, mape, _ in collect_sorted_rows(scores)]
    assert mapes == pytest.approx([0.257143, 0.364583], abs=1e-6)


def test_mape_ignores_nulls_and_is_finite_for_zero_price(spark):
    series = {
        1: [None, None, None, None, 1.0, 1.0],
        2: [9.0, 9.0, None, 1.0, 0.0, None],
    }
    forecasts, scores = backtest.backtest(
        Folds(panel(spark, series), SMALL_WALK_FORWARD)
    )
    expected_mape = 1 / sys.float_info.epsilon
    assert collect_sorted_rows(scores) == [(0, expected_mape, 1)]
    assert collect_sorted_rows(backtest.mape_by_item(forecasts)) == [
        (1, 0, None, None),
        (2, 1, expected_mape, expected_mape),
    ]


def test_unlabeled_items_are_scored_as_separate_cluster(spark):
    folds = Folds(
        panel(spark, {1: [1.0] * 8, 2: [1.0] * 8, 3: [2.0] * 4 + [1.0] * 4}),
        SMALL_WALK_FORWARD,
    )
    labels = make_df(spark, "item_id long, cluster long", [(3, 4)])
    scores = backtest.mape_by_cluster(backtest.backtest(folds).forecasts, labels)
    assert collect_sorted_rows(scores.where("step = 0")) == [
        (-1, 0, 0, 4, 2),
        (4, 0, 0.5, 2, 1),
    ]


def test_sweep_matches_separate_backtests_even_when_lookback_exceeds_history(spark):
    panel_df = panel(
        spark, {1: RISING_PRICES, 2: [5.0, 7.0, 3.0, None, 4.0, 6.0, 8.0, 2.0, 1.0]}
    )

    def compute_scores(lookback):
        return backtest.backtest(
            Folds(panel_df, WalkForwardConfig(4, 2, lookback))
        ).scores

    expected = [
        (lookback, step, pytest.approx(mape), count)
        for lookback in (1, 9)
        for step, mape, count in collect_sorted_rows(compute_scores(lookback))
    ]
    assert (
        collect_sorted_rows(
            backtest.lookback_sweep(Folds(panel_df, SMALL_WALK_FORWARD), [1, 9])
        )
        == expected
    )


def test_next_step_forecasts_start_after_panel_end(spark):
    folds = Folds(
        panel(spark, {1: [1.0, 2.0, 4.0], 2: [1.0, None, None]}, n_hours=6),
        SMALL_WALK_FORWARD,
    )
    forecasts = backtest.forecast_next_steps(folds, n_hours=6).drop("name")
    assert collect_sorted_rows(forecasts) == [
        (1, 0, 18, 3),
        (1, 1, 24, 3),
        (2, 0, 18, None),
        (2, 1, 24, None),
    ]


def test_backtest_without_lookahead_matches_per_fold_cleaning(spark):
    rng = random.Random(11)
    hours = [*range(72), *range(84, 110)]
    rows = [
        quote(item_id, hour, rng.choice([None, 900.0] + [rng.uniform(95, 105)] * 30))
        for item_id in range(4)
        for hour in hours
        if rng.random() > 0.05
    ]
    # Item 4 meets the liquidity threshold late, item 5 meets the coverage threshold late, and item 6 has no price.
    rows += [quote(4, hour, 100.0 + hour, 1 if hour < 64 else 10**7) for hour in hours]
    rows += [quote(5, hour, 50.0 + hour % 5) for hour in hours[13:]]
    rows += [(6, at(hour), 100.0, 10**6, None, None) for hour in hours]
    prices_df = prices(spark, rows * 2)
    catalog_df = catalog(spark, dict.fromkeys(range(1, 7), "rope"))
    config = CleaningConfig(coverage=0.8)
    folds = Folds(
        clean_panel(prices_df, catalog_df, config), WalkForwardConfig(10, 2, 2)
    )

    expected = {}
    for fold, test_start in collect_sorted_rows(folds.spans(), "fold", "test_start"):
        train_df = clean_panel(
            prices_df.where(col("datetime") < at(test_start)), catalog_df, config
        )
        trailing_mean = avg(when(col("datetime") >= at(test_start - 12), col("price")))
        means = train_df.groupBy("item_id").agg(trailing_mean).collect()
        expected |= {(item_id, fold): mean for item_id, mean in means}
    assert (4, 0) not in expected and (5, 0) not in expected and expected[1, 2] is None

    result = backtest_without_lookahead(prices_df, folds, config)
    forecasts = collect_sorted_rows(result, "item_id", "fold", "predicted")
    assert len(forecasts) == 2 * len(expected)
    assert {
        (item_id, fold): mean for item_id, fold, mean in forecasts
    } == pytest.approx(expected)
