"""A per-item model with a piecewise linear trend plus daily and weekly seasonality.

The model follows Taylor and Letham (2018) and is fitted by ridge regression. It is refitted for
every fold, using only that item's prices before the cutoff.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quotemill.functions.arrays import to_lists, to_vectors
from quotemill.functions.clock import DAY_HOURS, WEEK_HOURS
from quotemill.models.histories import explode_forecasts, price_histories
from quotemill.operators.backtest import Folds, forecast_vs_actual

TREND_SEGMENTS = 25
HARMONICS = 2
# Ridge penalty on the seasonal terms and on each change in trend slope (measured per week).
PENALTY = 0.3
# Fraction of the latest residual that carries over from one forecast step to the next.
PERSISTENCE = 0.9

# Number of items fitted in each vectorized batch.
_ITEMS_PER_BATCH = 32


def _regressors(hours: np.ndarray, cutoff: int) -> np.ndarray:
    """Build the design matrix: an intercept, trend hinges before ``cutoff``, and Fourier terms."""
    knots = np.linspace(hours[0], hours[cutoff], TREND_SEGMENTS, endpoint=False)
    hinges = np.maximum(hours[:, None] - knots, 0) / WEEK_HOURS
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * (hours % period) / period)
        for period in (DAY_HOURS, WEEK_HOURS)
        for harmonic in range(1, HARMONICS + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones(len(hours)), hinges, *fourier_terms])


def _masked_median(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a column vector of row medians where ``mask`` is true, or 0 if none are selected."""
    sorted_values = np.sort(np.where(mask, values, np.inf))
    count = mask.sum(axis=1, keepdims=True)
    middle = np.take_along_axis(
        sorted_values, np.hstack([(count - 1) // 2, count // 2]), axis=1
    )
    return np.where(count > 0, middle.mean(axis=1, keepdims=True), 0)


def _extrapolate(histories: np.ndarray, regressors: np.ndarray) -> np.ndarray:
    """Fit each history on the leading rows of ``regressors``, and predict the remaining rows.

    Matrix products are batched per item, so that an item's result doesn't depend on other items.
    """
    x_train, x_future = np.split(regressors, [histories.shape[1]])
    is_observed = ~np.isnan(histories)
    recency_rank = is_observed[:, ::-1].cumsum(axis=1)[:, ::-1]
    last_price = _masked_median(histories, is_observed & (recency_rank == 1))
    targets = np.where(is_observed, histories - last_price, 0)
    ridge_penalty = np.diag([0.0] + [PENALTY] * (x_train.shape[1] - 1))
    has_no_prices = recency_rank[:, :1] == 0

    def fit(weights: np.ndarray) -> np.ndarray:
        weighted_xt = x_train.T * (weights * is_observed + has_no_prices)[:, None, :]
        return np.linalg.solve(
            weighted_xt @ x_train + ridge_penalty, weighted_xt @ targets[..., None]
        )

    # Price crashes and mean-imputed gaps remain after cleaning, so refit with Huber weights.
    abs_residuals = np.abs(targets - (x_train @ fit(np.ones_like(targets)))[..., 0])
    huber_threshold = 2 * _masked_median(abs_residuals, is_observed)
    huber_threshold[huber_threshold == 0] = 1
    coefficients = fit(huber_threshold / np.maximum(abs_residuals, huber_threshold))
    recent_residual = _masked_median(
        targets - (x_train @ coefficients)[..., 0], is_observed & (recency_rank <= 3)
    )
    decayed_residual = recent_residual * PERSISTENCE ** np.arange(len(x_future))
    return np.where(
        has_no_prices,
        np.nan,
        last_price + (x_future @ coefficients)[..., 0] + decayed_residual,
    )


def backtest_trend_seasonal(folds: Folds) -> DataFrame:
    """Return predicted and actual prices per item, fold and step.

    Predictions are null for items with no price before the cutoff.
    """
    hours = np.array(folds.hours)
    cutoffs = folds.cuts
    horizon = folds.sizes.horizon

    @arrow_udf("array<double>")
    def trend_forecasts(batch: pa.Array) -> pa.Array:
        histories = np.array(to_vectors(batch))
        chunks = np.split(
            histories, range(_ITEMS_PER_BATCH, len(histories), _ITEMS_PER_BATCH)
        )
        predicted = np.empty((len(histories), len(cutoffs), horizon))
        for fold, cutoff in enumerate(cutoffs):
            regressors = _regressors(hours[: cutoff + horizon], cutoff)
            predicted[:, fold] = np.vstack(
                [_extrapolate(chunk[:, :cutoff], regressors) for chunk in chunks]
            )
        return to_lists(predicted.reshape(len(histories), -1))

    forecasts = price_histories(folds).withColumn(
        "forecasts", trend_forecasts("prices")
    )
    predictions = explode_forecasts(forecasts, folds).withColumnRenamed(
        "forecast", "predicted"
    )
    return forecast_vs_actual(predictions, folds)
