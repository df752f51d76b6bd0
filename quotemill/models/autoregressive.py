"""A global deep autoregressive model for probabilistic price forecasts.

Following Salinas et al. (2020), the network maps an item's normalized recent prices to the
distribution of its next price. Multi-step forecasts feed samples back in as inputs.

Training is data-parallel. In each epoch every shard of items trains a local copy of the
weights, and Spark averages the copies (McMahan et al., 2017). A backtest trains only on
the prices before its first fold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    lit,
    pmod,
    posexplode,
)

from quotemill.functions.arrays import to_lists, to_vectors
from quotemill.models.histories import explode_forecasts, price_histories
from quotemill.models.network import Network
from quotemill.operators.backtest import Folds, forecast_vs_actual
from quotemill.operators.explore import SEED

# Maps each forecast column to its quantile of the sampled prices.
QUANTILES = {"predicted_low": 0.1, "predicted": 0.5, "predicted_high": 0.9}

_MIN_SHARDS = 8
_SHARD_ITEMS = 512
# Clip normalized prices to this magnitude so that one price crash can't dominate a window.
_VALUE_LIMIT = 6.0


@dataclass(frozen=True)
class AutoregressiveConfig:
    """Architecture, training and sampling hyperparameters.

    Each epoch makes one pass over a shard's windows in ``batches`` steps, regardless of shard size.
    """

    context: int = 56
    hidden: tuple[int, ...] = (48, 32)
    epochs: int = 6
    batches: int = 100
    rate: float = 0.004
    paths: int = 100
    seed: int = SEED


def _interpolate_and_pad(prices: np.ndarray, length: int) -> np.ndarray:
    """Interpolate missing ``prices`` and left-pad them to at least ``length`` points.

    If no price is observed, the result is all NaN, which propagates to a null forecast.
    """
    observed_indices = np.flatnonzero(~np.isnan(prices))
    if not len(observed_indices):
        return np.full(length, np.nan)
    positions = np.arange(min(0, len(prices) - length), len(prices))
    return np.interp(positions, observed_indices, prices[observed_indices])


def _normalization_params(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's origin (recent mean) and scale (based on its mean absolute change)."""
    origin = contexts[:, -4:].mean(axis=1, keepdims=True)
    return origin, 4 * np.abs(np.diff(contexts)).mean(axis=1, keepdims=True)


def _rescale(
    prices: np.ndarray, origin: np.ndarray, norm_scale: np.ndarray
) -> np.ndarray:
    return ((prices - origin) / np.where(norm_scale > 0, norm_scale, 1)).clip(
        -_VALUE_LIMIT, _VALUE_LIMIT
    )


def _training_batches(
    histories: np.ndarray, model: AutoregressiveConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one epoch of shuffled (inputs, targets) batches, skipping constant contexts."""
    windows = np.lib.stride_tricks.sliding_window_view(
        histories, model.context + 1, axis=1
    )
    shuffled_indices = rng.permutation(windows.shape[0] * windows.shape[1])
    for batch_indices in np.array_split(shuffled_indices, model.batches):
        batch = windows[np.divmod(batch_indices, windows.shape[1])]
        origin, norm_scale = _normalization_params(batch[:, :-1])
        valid_windows = _rescale(batch, origin, norm_scale)[norm_scale[:, 0] > 0]
        if len(valid_windows):
            yield valid_windows[:, :-1], valid_windows[:, -1]


def _run_epoch(
    shards: DataFrame, network: Network, epoch: int, model: AutoregressiveConfig
) -> Network:
    """Train a copy of the network per shard and average the copies, weighted by item count."""
    learning_rate = model.rate * (1 - epoch / model.epochs)

    def train_shard(shard: pa.Table) -> pa.Table:
        prices = to_vectors(shard.sort_by("item_id")["prices"].combine_chunks())
        histories = np.array(
            [_interpolate_and_pad(history, model.context + 1) for history in prices]
        )
        rng = np.random.default_rng([model.seed, epoch, shard["shard"][0].as_py()])
        local_network = network.trained(
            _training_batches(histories, model, rng), learning_rate
        )
        return pa.table(
            {
                "items": [len(histories)],
                "weights": to_lists(local_network.weights[None]),
            }
        )

    averaged_rows = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "items long, weights array<double>")
        .select("items", posexplode("weights").alias("position", "weight"))
        .groupBy("position")
        .agg(F.sum(col("weight") * col("items")) / F.sum("items"))
        .collect()
    )
    weights = np.array([weight for _, weight in sorted(averaged_rows)])
    # Round because training amplifies floating-point differences from Spark's summation order.
    return Network(network.widths, weights.round(7)) if averaged_rows else network


def train_network(
    histories: DataFrame, cutoff: int, model: AutoregressiveConfig
) -> Network:
    """Train a single network on the first ``cutoff`` prices of every item."""
    shard_count = max(_MIN_SHARDS, math.ceil(histories.count() / _SHARD_ITEMS))
    shards = (
        histories.withColumn("prices", F.slice("prices", 1, cutoff))
        .where(array_min("prices") < array_max("prices"))
        .withColumn("shard", pmod(F.hash("item_id"), lit(shard_count)))
        .repartitionById(min(shard_count, histories.rdd.getNumPartitions()), "shard")
    )
    network = Network.random(model.context, model.hidden, model.seed)
    for epoch in range(model.epochs):
        network = _run_epoch(shards, network, epoch, model)
    return network


def _sample_paths(
    network: Network, contexts: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Sample one path per context and row of ``noise``. The output axes are (context, path, step)."""
    context_length = contexts.shape[1]
    tiled_noise = np.tile(noise, (len(contexts), 1))
    paths = np.hstack([contexts.repeat(len(noise), axis=0), np.empty_like(tiled_noise)])
    for step, step_noise in enumerate(tiled_noise.T):
        window = paths[:, step : step + context_length]
        origin, norm_scale = _normalization_params(window)
        loc, scale = network.predict(_rescale(window, origin, norm_scale))
        paths[:, step + context_length] = origin[:, 0] + norm_scale[:, 0] * (
            loc + scale * step_noise
        )
    return paths[:, context_length:].reshape(len(contexts), *noise.shape)


def forecast_quantiles(
    network: Network, model: AutoregressiveConfig, cutoffs: Sequence[int], horizon: int
) -> Column:
    """Return a column of ``QUANTILES`` forecast from ``prices``, ordered by cutoff and then step.

    Each forecast uses only the prices before its cutoff, and is null if there are none.
    """
    # Antithetic sampling reduces the variance of the median. All items share the same draws.
    draws = np.random.default_rng(model.seed).laplace(size=(model.paths // 2, horizon))
    noise = np.vstack([draws, -draws])

    def compute_quantiles(prices: np.ndarray) -> np.ndarray:
        contexts = [
            _interpolate_and_pad(prices[:cutoff], model.context)[-model.context :]
            for cutoff in cutoffs
        ]
        paths = _sample_paths(network, np.reshape(contexts, (-1, model.context)), noise)
        return (
            np.quantile(paths, list(QUANTILES.values()), axis=1)
            .reshape(len(QUANTILES), -1)
            .T
        )

    @arrow_udf("array<array<double>>")
    def sampled_forecasts(batch: pa.Array) -> pa.Array:
        quantiles = np.vstack(
            [compute_quantiles(prices) for prices in to_vectors(batch)]
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(cutoffs) * horizon
        return pa.ListArray.from_arrays(offsets, to_lists(quantiles))

    return sampled_forecasts("prices")


def with_quantile_columns(rows: DataFrame) -> DataFrame:
    """Split ``forecast``, one element of :func:`forecast_quantiles`, into a column per quantile."""
    columns = {name: col("forecast")[index] for index, name in enumerate(QUANTILES)}
    return rows.withColumns(columns).drop("forecast")


def backtest_autoregressive(
    folds: Folds, model: AutoregressiveConfig = AutoregressiveConfig()
) -> DataFrame:
    """Return the median forecast, 80% prediction interval and actual price per item, fold and step.

    Forecasts are null for items with no price before the cutoff.
    """
    histories = price_histories(folds)
    network = train_network(histories, folds.cuts.start, model)
    forecasts = forecast_quantiles(network, model, folds.cuts, folds.sizes.horizon)
    predictions = explode_forecasts(histories.withColumn("forecasts", forecasts), folds)
    return forecast_vs_actual(with_quantile_columns(predictions), folds)
