"""K-means clustering of price series using dynamic time warping (DTW).

The series stay on the executors. Each pass broadcasts the current centroids and computes either
labels or one sum per centroid point, so the amount collected is independent of the item count.
Centroids are updated with DTW barycenter averaging (Petitjean, Ketterlin and Gançarski, 2011).

The functions take the output of ``build_series_vectors``. Pass it through
``ensure_min_partitions`` first: DTW costs far more per byte than Spark's partition sizing assumes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    inline,
    least,
    lit,
    log,
    pmod,
    size,
    try_divide,
    xxhash64,
)

from quotemill.functions import warping
from quotemill.functions.arrays import create_local_df, to_lists, to_vectors
from quotemill.operators.distribute import ensure_min_partitions
from quotemill.operators.explore import SEED
from quotemill.operators.reshape import build_series_vectors
from quotemill.schemas import CENTROIDS_SCHEMA, SERIES_TYPE, DOUBLE, INT, LONG, record
from quotemill.session import materialize, run_concurrently

# Maps each cluster ID to its centroid vector.
Centroids = dict[int, np.ndarray]

# Centroid points are rounded to this many decimals after each averaging step.
CENTROID_DECIMALS = 6

# Number of candidate series sampled for each initial centroid.
_SEED_TRIALS = 3
# Number of input partitions per reducer when aggregating partial sums.
_REDUCE_FAN_IN = 64

_SUMS_SCHEMA = record(
    cluster=LONG, point=LONG, coarse=DOUBLE, fine=DOUBLE, pairs=DOUBLE
)
_SWEEP_SCHEMA = record(
    k=INT, cluster=INT, item_count=LONG, inertia=DOUBLE, centroid=SERIES_TYPE
)


@dataclass(frozen=True)
class KMeansConfig:
    """Iteration limits for k-means. Fitting stops early only on exact convergence."""

    iterations: int = 5
    averaging_steps: int = 5


class ClusteringResult(NamedTuple):
    """Final centroids, and the items with the ``cluster`` and ``distance`` of the nearest one."""

    centroids: Centroids
    labeled: DataFrame


def read_centroids(centroids_df: DataFrame) -> Centroids:
    """Collect centroids from a DataFrame with ``centroid_id`` and ``series`` columns."""
    rows = centroids_df.select("centroid_id", "series").collect()
    return {cluster: np.array(centroid) for cluster, centroid in rows}


def centroid_table(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """Convert centroids to a DataFrame; the inverse of :func:`read_centroids`."""
    return create_local_df(spark, CENTROIDS_SCHEMA, list(centroids.items()))


def _centroid_distances(
    series_df: DataFrame,
    centroids: Centroids,
    distance_fn: Callable = warping.distance_table,
) -> Column:
    """Build an array column with one (``distance``, ``cluster``) struct per centroid."""
    centroids_bc = series_df.sparkSession.sparkContext.broadcast(
        list(centroids.values())
    )

    @arrow_udf("array<double>")
    def dtw_distances_udf(batch: pa.Array) -> pa.Array:
        return to_lists(distance_fn(to_vectors(batch), centroids_bc.value))

    clusters = lit(list(centroids)).cast("array<bigint>")
    return arrays_zip(
        dtw_distances_udf("series").alias("distance"), clusters.alias("cluster")
    )


def dtw_distances(series_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute the DTW distance from every series to every centroid."""
    distances_df = series_df.select(
        "item_id", inline(_centroid_distances(series_df, centroids))
    )
    return distances_df.select("item_id", "cluster", "distance")


def dtw_assign(series_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster`` and ``distance`` of the nearest centroid, breaking ties by lowest ID."""
    distances = _centroid_distances(series_df, centroids, warping.nearest_table)
    nearest_df = series_df.withColumn("nearest", array_min(distances))
    labeled_df = nearest_df.select(
        *series_df.columns, "nearest.cluster", "nearest.distance"
    )
    return labeled_df if centroids else labeled_df.limit(0)


def compute_cluster_labels(scaled_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each item in a standardized panel to a cluster, materialized for downstream joins."""
    labeled_df = dtw_assign(
        ensure_min_partitions(build_series_vectors(scaled_df)), centroids
    )
    return materialize(labeled_df.select("item_id", "name", "cluster", "distance"))


def _aligned_sums(
    batch: pa.RecordBatch, centroids: Centroids
) -> Iterator[pa.RecordBatch]:
    """Yield the sum and count of the series values aligned to each centroid point, per cluster.

    Each value is split into coarse and fine fixed-point components. These sum without rounding
    error, so the totals are independent of row order and partitioning.
    """
    distance_hints = None
    if "distance" in batch.column_names:
        batch = batch.sort_by([("cluster", "ascending"), ("distance", "ascending")])
        distance_hints = batch["distance"].to_numpy(zero_copy_only=False)
    series = to_vectors(batch["series"])
    labels = batch["cluster"].to_pylist()
    pairs = [
        (member, centroids[cluster])
        for member, cluster in zip(series, labels, strict=True)
    ]
    sums = {cluster: np.zeros((3, len(centroids[cluster]))) for cluster in set(labels)}
    for i, series_idx, centroid_idx in warping.alignments(pairs, distance_hints):
        values = series[i][series_idx]
        coarse = np.rint(values * 2.0**20) / 2.0**20
        fine = np.rint((values - coarse) * 2.0**46) / 2.0**46
        sums[labels[i]] += [
            np.bincount(centroid_idx, weights) for weights in (coarse, fine, None)
        ]
    for cluster, (coarse, fine, counts) in sums.items():
        keys = {
            "cluster": np.full(len(counts), cluster),
            "point": np.arange(len(counts)),
        }
        yield pa.record_batch({**keys, "coarse": coarse, "fine": fine, "pairs": counts})


def _averaging_step(
    labeled_df: DataFrame, centroids: Centroids, num_reducers: int
) -> Centroids:
    centroids_bc = labeled_df.sparkSession.sparkContext.broadcast(centroids)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _aligned_sums(batch, centroids_bc.value)

    mean = F.round(
        (F.sum("coarse") + F.sum("fine")) / F.sum("pairs"), CENTROID_DECIMALS
    )
    hint_cols = [column for column in labeled_df.columns if column == "distance"]
    point_means = (
        labeled_df.select("cluster", "series", *hint_cols)
        .mapInArrow(sum_batches, _SUMS_SCHEMA)
        .repartition(num_reducers, "cluster", "point")
        .groupBy("cluster", "point")
        .agg(mean)
        .collect()
    )
    updated = {
        cluster: centroid.astype(float) for cluster, centroid in centroids.items()
    }
    for cluster, point, value in point_means:
        updated[cluster][point] = value
    return updated


def _centroids_equal(left: Centroids, right: Centroids) -> bool:
    return all(
        np.array_equal(centroid, right[cluster]) for cluster, centroid in left.items()
    )


def dtw_barycenters(
    labeled_df: DataFrame, centroids: Centroids, max_steps: int = 5
) -> Centroids:
    """Update each centroid point to the mean of its aligned values, up to ``max_steps`` times.

    Labels are held fixed, so persist ``labeled_df`` first. Centroids of empty clusters are left
    unchanged. An optional ``distance`` column speeds up the warping path search without affecting
    the result.
    """
    num_reducers = 1 + labeled_df.rdd.getNumPartitions() // _REDUCE_FAN_IN
    for _ in range(max_steps):
        centroids, previous = (
            _averaging_step(labeled_df, centroids, num_reducers),
            centroids,
        )
        if _centroids_equal(centroids, previous):
            break
    return centroids


def dtw_kmeans(
    series_df: DataFrame, centroids: Centroids, effort: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means from the given initial ``centroids``, preserving their cluster IDs.

    Intermediate labels are only cached, since they can be recomputed from ``series_df`` if lost.
    """
    for remaining in range(effort.iterations, -1, -1):
        labeled_df = dtw_assign(series_df, centroids).persist()
        try:
            updated = dtw_barycenters(
                labeled_df, centroids, effort.averaging_steps if remaining else 0
            )
            if _centroids_equal(updated, centroids):
                return ClusteringResult(
                    centroids, materialize(labeled_df.drop("series"))
                )
        finally:
            labeled_df.unpersist()
        centroids = updated
    raise ValueError(f"The number of iterations can't be negative: {effort.iterations}")


def _sample_candidates(
    series_df: DataFrame, costs_df: DataFrame, seed: int, cluster: int
) -> Centroids:
    """Sample candidate series with probability proportional to ``cost``, keyed by item ID."""
    uniform = (pmod(xxhash64(lit(seed), lit(cluster), "item_id"), 2**52) + 0.5) / 2**52
    sort_key = try_divide(-log(uniform), "cost")
    sampled = costs_df.orderBy(sort_key.asc_nulls_last(), uniform, "item_id").take(
        _SEED_TRIALS
    )
    candidates_df = series_df.where(
        col("item_id").isin([row.item_id for row in sampled])
    )
    return read_centroids(candidates_df.withColumnRenamed("item_id", "centroid_id"))


def seed_centroids(series_df: DataFrame, k: int, seed: int = SEED) -> Centroids:
    """Select up to ``k`` series as initial centroids, resampled to the maximum series length.

    Uses greedy k-means++ (Arthur and Vassilvitskii, 2007) over all series at full length, with one
    distance pass per centroid. A series' cost is its squared distance to the nearest centroid
    selected so far. The centroids for a smaller ``k`` are a prefix of those for a larger one.
    """
    if k < 1:
        raise ValueError(f"The cluster count must be at least 1: {k}")
    num_series, max_length = series_df.agg(count("*"), F.max(size("series"))).first()
    costs_df = series_df.select("item_id", lit(math.inf).alias("cost"))
    centroids = {}
    for cluster in range(min(k, num_series)):
        candidates = _sample_candidates(series_df, costs_df, seed, cluster)
        new_cost = least("cost", F.pow("distance", 2))
        distances_df = series_df.select(
            "item_id", _centroid_distances(series_df, candidates).alias("trials")
        )
        trials_df = materialize(distances_df.join(costs_df, "item_id")).select(
            "*", inline("trials")
        )
        # Decimal sums are order-independent, so partitioning can't affect which candidate is chosen.
        totals_df = trials_df.groupBy("cluster").agg(
            F.sum(new_cost.try_cast("decimal(28, 8)"))
        )
        best_id = min(
            totals_df.collect(), key=lambda row: (row[1] or 0, row.cluster)
        ).cluster
        costs_df = trials_df.where(col("cluster") == best_id).select(
            "item_id", new_cost.alias("cost")
        )
        centroids[cluster] = warping.resample_series(candidates[best_id], max_length)
    return centroids


def cluster_series(
    series_df: DataFrame,
    k: int = 5,
    seed: int = SEED,
    effort: KMeansConfig = KMeansConfig(),
) -> ClusteringResult:
    """Fit ``k`` clusters with k-means++ initialization. Deterministic for a given ``seed``."""
    return dtw_kmeans(series_df, seed_centroids(series_df, k, seed), effort)


def with_centroid(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``centroid`` vector of each row's ``cluster``."""
    centroids_df = centroid_table(df.sparkSession, centroids).toDF(
        "cluster", "centroid"
    )
    return df.join(broadcast(centroids_df), "cluster")


def cluster_count_sweep(
    series_df: DataFrame,
    k_values: Sequence[int],
    seed: int = SEED,
    effort: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Return the size, inertia and centroid of every cluster for each of ``k_values``.

    Values greater than the number of series are skipped. The fits run concurrently, so one keeps
    the executors busy while another collects its sums.
    """
    spark = series_df.sparkSession
    initial_centroids = list(
        seed_centroids(series_df, max(k_values, default=1), seed).items()
    )

    def fit_and_summarize(k: int) -> DataFrame:
        centroids, labeled_df = dtw_kmeans(
            series_df, dict(initial_centroids[:k]), effort
        )
        stats_df = labeled_df.groupBy("cluster").agg(
            count("*").alias("item_count"), F.sum(F.pow("distance", 2)).alias("inertia")
        )
        return (
            with_centroid(stats_df, centroids).withColumn("k", lit(k)).to(_SWEEP_SCHEMA)
        )

    summaries = run_concurrently(
        spark,
        [
            partial(fit_and_summarize, k)
            for k in k_values
            if k <= len(initial_centroids)
        ],
    )
    return reduce(DataFrame.union, summaries, create_local_df(spark, _SWEEP_SCHEMA))
