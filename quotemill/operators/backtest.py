"""Walk-forward backtesting, and the trailing-mean baseline that models are compared against.

All folds are computed at once, with the fold as an extra grouping key. The lookup tables that map
datetimes to folds and steps are bounded by the date range, so they are small enough to broadcast.

The clean panel is built from the full history, so cleaning introduces slight look-ahead bias into
these scores. :mod:`quotemill.operators.point_in_time` removes that bias.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import bucket_number, bucket_time
from quotemill.functions.measures import relative_error
from quotemill.schemas import INT, LONG, record


@dataclass(frozen=True)
class WalkForwardConfig:
    """Backtest window sizes, measured in panel time steps."""

    min_train: int = 500
    horizon: int = 7
    lookback: int = 7

    def __post_init__(self) -> None:
        if min(self.min_train, self.horizon, self.lookback) < 1:
            raise ValueError(f"All sizes must be at least 1: {self}")


class Folds:
    """Expanding-window train/test splits over a panel's timeline.

    ``hours`` lists the panel's datetimes in hours since the epoch, and is bounded by the date range.
    Fold ``f`` trains on the positions before ``cuts[f]`` and tests on the next ``horizon`` steps.
    An incomplete final test window is dropped.
    """

    def __init__(
        self, panel: DataFrame, config: WalkForwardConfig = WalkForwardConfig()
    ) -> None:
        bucket_counts = sorted(
            panel.groupBy(bucket_number("datetime")).count().collect()
        )
        self.panel = panel
        self.sizes = config
        self.hours = [hour for hour, _ in bucket_counts]
        self.cuts = range(
            config.min_train, len(bucket_counts) - config.horizon + 1, config.horizon
        )
        self._rows_before = list(
            accumulate((count for _, count in bucket_counts), initial=0)
        )

    def spans(self) -> DataFrame:
        """Return one row per fold with its inclusive time bounds and train/test row counts."""
        bound_columns = [
            "train_start",
            "lookback_start",
            "train_end",
            "test_start",
            "test_end",
        ]
        rows = []
        for fold, cutoff in enumerate(self.cuts):
            end = cutoff + self.sizes.horizon
            positions = (
                0,
                max(0, cutoff - self.sizes.lookback),
                cutoff - 1,
                cutoff,
                end - 1,
            )
            train_count = self._rows_before[cutoff]
            total_count = self._rows_before[end]
            hours = [self.hours[position] for position in positions]
            rows.append((fold, *hours, train_count, total_count - train_count))
        schema = record(
            fold=INT,
            **dict.fromkeys(bound_columns, LONG),
            train_rows=LONG,
            test_rows=LONG,
        )
        spans_df = create_local_df(self.panel.sparkSession, schema, rows)
        return spans_df.withColumns(
            {name: bucket_time(col(name)) for name in bound_columns}
        )

    def rows(self, steps: range, fold_ids: range | None = None) -> DataFrame:
        """Return the panel rows at ``steps`` from each cutoff, tagged with ``fold`` and ``step``.

        Negative steps are training rows. Negative ``fold_ids`` are earlier cutoffs at the same spacing.
        """
        fold_ids = range(len(self.cuts)) if fold_ids is None else fold_ids
        lookup_rows = [
            (fold, step, self.hours[position])
            for fold in fold_ids
            for step in steps
            if 0
            <= (position := self.cuts.start + fold * self.cuts.step + step)
            < len(self.hours)
        ]
        hour_lookup = create_local_df(
            self.panel.sparkSession, record(fold=INT, step=INT, hour=LONG), lookup_rows
        )
        datetime_lookup = hour_lookup.select(
            "fold", "step", bucket_time(col("hour")).alias("datetime")
        )
        return self.panel.join(broadcast(datetime_lookup), "datetime")


class BacktestResult(NamedTuple):
    """Predicted and actual prices, and the error metrics per step."""

    forecasts: DataFrame
    scores: DataFrame


def trailing_mean_forecast(folds: Folds) -> DataFrame:
    """Return the mean price over the last ``lookback`` training steps, per item and fold."""
    lookback_rows = folds.rows(range(-folds.sizes.lookback, 0))
    return lookback_rows.groupBy("item_id", "fold").agg(avg("price").alias("predicted"))


def forecast_vs_actual(predictions: DataFrame, folds: Folds) -> DataFrame:
    """Left-join test rows to predictions. Without a ``step``, a prediction covers the horizon."""
    join_keys = [
        column
        for column in ("item_id", "fold", "step")
        if column in predictions.columns
    ]
    value_columns = [
        column for column in predictions.columns if column not in join_keys
    ]
    return (
        folds.rows(range(folds.sizes.horizon))
        .join(predictions, join_keys, "left")
        .select(
            "item_id",
            "fold",
            "step",
            "datetime",
            *value_columns,
            col("price").alias("actual"),
        )
    )


def _error() -> Column:
    return relative_error(col("actual"), col("predicted"))


def mape_by(
    forecasts: DataFrame, *keys: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute MAPE and the scored row count per group, skipping null predictions and actuals."""
    valid_pairs = forecasts.dropna(subset=["predicted", "actual"])
    return valid_pairs.groupBy(*keys).agg(
        avg(_error()).alias("mape"), F.count("*").alias("pair_count"), *extra
    )


def backtest(folds: Folds) -> BacktestResult:
    """Backtest the trailing-mean baseline, with one shuffle of the rows that the folds use."""
    step = col("step")
    price = col("price")
    fold_window = Window.partitionBy("item_id", "fold")
    forecasts = (
        folds.rows(range(-folds.sizes.lookback, folds.sizes.horizon))
        .withColumn("predicted", avg(when(step < 0, price)).over(fold_window))
        .where(step >= 0)
        .select(
            "item_id", "fold", "step", "datetime", "predicted", price.alias("actual")
        )
    )
    return BacktestResult(forecasts, mape_by(forecasts, "step"))


def mape_by_item(forecasts: DataFrame) -> DataFrame:
    """Compute MAPE and maximum error per item. Items with no scored rows get null errors."""
    return forecasts.groupBy("item_id").agg(
        F.count(_error()).alias("pair_count"),
        avg(_error()).alias("mape"),
        F.max(_error()).alias("max_error"),
    )


def mape_by_cluster(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute MAPE per cluster and step. Unlabeled items are assigned to cluster -1."""
    labeled = forecasts.join(labels.select("item_id", "cluster"), "item_id", "left")
    item_count = count_distinct("item_id").alias("item_count")
    return mape_by(
        labeled.fillna({"cluster": -1}), "cluster", "step", extra=[item_count]
    )


def lookback_sweep(folds: Folds, lookbacks: Sequence[int]) -> DataFrame:
    """Compute baseline MAPE per lookback and step, in a single pass over the same folds."""
    step = col("step")
    price = col("price")
    fold_window = Window.partitionBy("item_id", "fold")
    trials = [
        struct(
            lit(lookback).alias("lookback"),
            avg(when(step.between(-lookback, -1), price))
            .over(fold_window)
            .alias("predicted"),
        )
        for lookback in lookbacks
    ]
    forecasts = (
        folds.rows(range(-max(lookbacks), folds.sizes.horizon))
        .withColumn("trials", array(*trials))
        .where(step >= 0)
        .select("step", price.alias("actual"), inline("trials"))
    )
    return mape_by(forecasts, "lookback", "step")


def compare_with_baseline(forecasts: DataFrame, folds: Folds) -> DataFrame:
    """Compare model and baseline MAPE per step, on the rows where both have a prediction."""
    baseline = (
        trailing_mean_forecast(folds)
        .withColumnRenamed("predicted", "baseline")
        .dropna()
    )
    baseline_mape = avg(relative_error(col("actual"), col("baseline"))).alias(
        "baseline_mape"
    )
    return mape_by(
        forecasts.join(baseline, ["item_id", "fold"]), "step", extra=[baseline_mape]
    )


def forecast_next_steps(folds: Folds, n_hours: int) -> DataFrame:
    """Return the baseline forecast for ``horizon`` buckets of ``n_hours`` after the panel ends."""
    lookback_hours = folds.hours[-folds.sizes.lookback :] or [0]
    lookback_price = when(bucket_number("datetime") >= lookback_hours[0], col("price"))
    forecast_time = bucket_time(
        (col("step") + 1).cast("bigint") * n_hours + lookback_hours[-1]
    )
    return (
        folds.panel.groupBy("item_id", "name")
        .agg(avg(lookback_price).alias("predicted"))
        .withColumn("step", explode(sequence(lit(0), lit(folds.sizes.horizon - 1))))
        .select("item_id", "name", "step", forecast_time.alias("datetime"), "predicted")
    )
