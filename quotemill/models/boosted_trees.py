"""A global gradient-boosted tree model for direct multi-step forecasting.

The target is the price's relative change from the trailing mean, so items at all price levels can
share one model. Examples come from cutoffs that extend back through the whole history at the fold
spacing. The trees are fitted once, on the examples that end before the first fold.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, signum, try_divide, when

from quotemill.functions.clock import WEEK_HOURS, bucket_number
from quotemill.operators.backtest import Folds
from quotemill.operators.explore import SEED
from quotemill.schemas import QUOTE_KEY
from quotemill.session import materialize

# Clip relative changes to this magnitude so that a few price crashes don't dominate the loss.
MAX_RELATIVE_CHANGE = 0.1
# Weekly seasonality is averaged over this many earlier examples at the same hour of the week.
PATTERN_EXAMPLES = 8
# Minimum number of training tasks, and the approximate maximum number of examples per task.
_MIN_TASKS = 8
_EXAMPLES_PER_TASK = 1_000_000

FEATURES = [
    "step",
    "last_move",
    "recent_move",
    "drift",
    "weekly_move",
    "surprise",
    "expected_move",
    "margin_share",
    "volume_change",
]


def _clipped_relative_change(price: Column, level: Column) -> Column:
    change = try_divide(price, level) - 1
    return when(
        F.abs(change) > MAX_RELATIVE_CHANGE, signum(change) * MAX_RELATIVE_CHANGE
    ).otherwise(change)


def _build_examples(folds: Folds) -> DataFrame:
    """Build one row per item, cutoff and step, with pre-cutoff features and the ``move`` label."""
    config = folds.sizes
    step = col("step")
    price = col("price")
    level = col("level")
    earliest_fold = -((config.min_train - 1) // config.horizon)
    fold_rows = folds.rows(
        range(-config.lookback, config.horizon), range(earliest_fold, len(folds.cuts))
    )

    def trailing_mean(column: str, lookback: int) -> Column:
        lookback_values = when(step.between(-lookback, -1), col(column))
        return avg(lookback_values).over(
            Window.partitionBy("item_id", "fold").orderBy("step")
        )

    lag_window = Window.partitionBy("item_id", "step").orderBy("fold")
    hour_of_week_window = (
        Window.partitionBy("item_id", "step", bucket_number("datetime") % WEEK_HOURS)
        .orderBy("fold")
        .rowsBetween(-PATTERN_EXAMPLES, -1)
    )
    trailing_columns = {
        "level": trailing_mean("price", config.lookback),
        "last_price": trailing_mean("price", 1),
        "recent_price": trailing_mean("price", 3),
        "mean_margin": trailing_mean("margin", config.lookback),
        "mean_volume": trailing_mean("volume", config.lookback),
    }
    relative_columns = {
        "move": _clipped_relative_change(price, level),
        "last_move": _clipped_relative_change(col("last_price"), level),
        "recent_move": _clipped_relative_change(col("recent_price"), level),
        "drift": _clipped_relative_change(level, lag(level).over(lag_window)),
        "margin_share": try_divide("mean_margin", level),
        "volume_change": try_divide("mean_volume", lag("mean_volume").over(lag_window))
        - 1,
    }
    seasonal_columns = {
        "weekly_move": avg("move").over(hour_of_week_window),
        "surprise": col("recent_move") - avg("recent_move").over(hour_of_week_window),
    }
    return (
        fold_rows.repartition("item_id")
        .withColumns(trailing_columns)
        .where(step >= 0)
        .withColumns(relative_columns)
        .withColumns(seasonal_columns)
        .withColumn("expected_move", col("weekly_move") + col("surprise"))
        .fillna(0.0, FEATURES)
        .select("item_id", "fold", "datetime", "price", "level", "move", *FEATURES)
    )


def backtest_boosted_trees(
    folds: Folds, trees: int = 10, depth: int = 4, seed: int = SEED
) -> DataFrame:
    """Return predicted and actual prices per item, fold and step.

    Predictions are null wherever the baseline forecast is null.
    """
    examples = materialize(_build_examples(folds))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train_df = examples.where((col("fold") < 0) & col("move").isNotNull())
    test_df = examples.where(col("fold") >= 0)

    if folds.cuts and (example_count := train_df.count()):
        # Split points are sampled per partition, so fix partitioning and order for reproducibility.
        partition_count = max(_MIN_TASKS, math.ceil(example_count / _EXAMPLES_PER_TASK))
        train_df = train_df.repartition(
            partition_count, "item_id"
        ).sortWithinPartitions(QUOTE_KEY)
        regressor = GBTRegressor(
            labelCol="move",
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.2,
            minInstancesPerNode=20,
            seed=seed,
        )
        test_df = regressor.fit(assembler.transform(train_df)).transform(
            assembler.transform(test_df)
        )
    else:
        test_df = test_df.withColumn("prediction", lit(0.0))
    predicted = (col("level") * (1 + col("prediction"))).alias("predicted")
    actual = col("price").alias("actual")
    return test_df.select("item_id", "fold", "step", "datetime", predicted, actual)
