"""Approximate nearest neighbor search under dynamic time warping (DTW).

1. Compute a short signature for each series from features that are nearly invariant to warping.
2. Sort the items along several random space-filling curves over the signatures, and split each
   ordering into equal-sized blocks. Splitting by row index bounds the block size even when most
   items have the same shape. An item's candidates are the items in its blocks with the nearest
   signatures.
3. Compute exact distances to the candidates on the full series. Then iteratively evaluate
   neighbors of neighbors until the neighbor lists converge, which recovers most of the neighbors
   that the signatures missed (NN-Descent; Dong, Charikar and Li, 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    nullif,
    posexplode,
    row_number,
)

from quotemill.functions import warping
from quotemill.functions.arrays import to_lists, to_vectors
from quotemill.operators.distribute import with_row_index
from quotemill.operators.explore import SEED
from quotemill.session import materialize

_PAIR_KEYS = ["item_id", "neighbor_id"]
_EDGES_SCHEMA = "item_id long, neighbor_id long, distance double"

# Each curve uses this many random projection axes, each quantized into 2**bits cells of this width.
_CURVE_AXES = 7
_Z_ORDER_BITS = 9
_CELL_WIDTH = 1 / 64

# Maximum pairs per task. A task therefore holds at most twice as many series in memory.
_PAIRS_PER_BATCH = 4096
# Broadcast up to this many pairs to avoid shuffling the series for the join.
_MAX_BROADCAST_PAIRS = 100_000


@dataclass(frozen=True)
class NeighborSearchConfig:
    """Neighbor search parameters. Higher values improve recall at a proportional cost."""

    orderings: int = 6
    block_size: int = 512
    candidates_per_neighbor: int = 3
    seed: int = SEED


def compute_shape_signature(series: np.ndarray) -> np.ndarray:
    """Extract features of a standardized series, weighted by their contribution to DTW distance."""
    smoothed = warping.piecewise_aggregate(series, 64)
    quantile_means = warping.piecewise_aggregate(np.sort(series), 8)
    roughness = [
        np.linalg.norm(series[lag:] - series[:-lag]) / math.sqrt(len(series))
        for lag in (1, 2, 4, 8, 16)
    ]
    extrema = [
        warping.resample_series(ufunc.accumulate(values), 3)
        for ufunc in (np.maximum, np.minimum)
        for values in (smoothed, smoothed[::-1])
    ]
    segment_means = warping.piecewise_aggregate(smoothed, 8)
    return np.concatenate(
        [
            quantile_means,
            2 * np.array(roughness),
            np.ravel(extrema) / 2,
            0.15 * segment_means,
        ]
    )


def _compute_z_order_keys(
    signatures: np.ndarray, search: NeighborSearchConfig
) -> np.ndarray:
    """Compute each signature's sort key on every randomly projected and shifted Z-order curve."""
    rng = np.random.default_rng(search.seed)
    n_features = signatures.shape[1]
    axes = rng.normal(size=(n_features, search.orderings, _CURVE_AXES)) / math.sqrt(
        n_features
    )
    shifts = rng.uniform(0, 2**_Z_ORDER_BITS, size=axes.shape[1:])
    cells = np.floor(np.tensordot(signatures, axes, 1) / _CELL_WIDTH + shifts).astype(
        np.int64
    )
    keys = np.zeros(cells.shape[:2], dtype=np.int64)
    for bit in reversed(range(_Z_ORDER_BITS)):
        for axis in range(_CURVE_AXES):
            keys = (keys << 1) | ((cells[:, :, axis] >> bit) & 1)
    return keys


def _assign_blocks(series: DataFrame, search: NeighborSearchConfig) -> DataFrame:
    """Return one row per item and ordering, with the item's signature and assigned ``block``."""

    @arrow_udf("array<double>")
    def signature_udf(batch: pa.Array) -> pa.Array:
        return to_lists(
            np.array([compute_shape_signature(vector) for vector in to_vectors(batch)])
        )

    @arrow_udf("array<bigint>")
    def z_order_keys_udf(batch: pa.Array) -> pa.Array:
        return to_lists(_compute_z_order_keys(np.array(to_vectors(batch)), search))

    signatures = series.select("item_id", signature_udf("series").alias("signature"))
    keyed_signatures = materialize(
        signatures.withColumn("places", z_order_keys_udf("signature"))
    )
    item_count = max(1, keyed_signatures.count())
    exploded_keys = posexplode("places").alias("ordering", "place")
    entries = keyed_signatures.select("item_id", "signature", exploded_keys)
    # Every ordering contains each item exactly once, so no block spans two orderings.
    block = floor(
        col("position") * math.ceil(item_count / search.block_size) / item_count
    )
    indexed = with_row_index(entries, ["ordering", "place", "item_id"], "position")
    return indexed.select("item_id", "signature", block.alias("block"))


def _select_top_k_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` shortest edges, with their ``neighbor_rank``."""
    rank_window = Window.partitionBy("item_id").orderBy("distance", "neighbor_id")
    ranked = edges.withColumn("neighbor_rank", row_number().over(rank_window))
    return ranked.where(col("neighbor_rank") <= k)


def _generate_candidates(
    series: DataFrame, k: int, search: NeighborSearchConfig
) -> DataFrame:
    def find_nearest_in_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item_id")
        ids = block["item_id"].to_numpy()
        signatures = np.array(to_vectors(block["signature"].combine_chunks()))
        sq_distances = sum(
            np.subtract.outer(feature, feature) ** 2 for feature in signatures.T
        )
        np.fill_diagonal(sq_distances, np.inf)
        top_k = np.argsort(sq_distances, axis=1, kind="stable")[
            :, : min(k, len(ids) - 1)
        ]
        columns = (
            ids.repeat(top_k.shape[1]),
            ids[top_k],
            np.take_along_axis(sq_distances, top_k, axis=1),
        )
        return pa.table(
            [column.ravel() for column in columns], [*_PAIR_KEYS, "distance"]
        )

    candidates = (
        _assign_blocks(series, search)
        .repartition(series.rdd.getNumPartitions(), "block")
        .groupBy("block")
        .applyInArrow(find_nearest_in_block, _EDGES_SCHEMA)
    )
    return _select_top_k_edges(candidates.repartition("item_id").distinct(), k)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate regardless of order, since the distance is symmetric."""
    non_self_pairs = pairs.where(col("item_id") != col("neighbor_id"))
    return (
        non_self_pairs.select(least(*_PAIR_KEYS), greatest(*_PAIR_KEYS))
        .toDF(*_PAIR_KEYS)
        .distinct()
    )


def _batch_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Split pairs into equal-sized batches, with one row per ``batch`` and required series.

    Each row lists the item's ``partners`` in the batch. An item's pairs are contiguous, so at worst
    about one series is shuffled per pair. Splitting by row index avoids skew from high-degree items.
    """
    pair_count = max(1, pairs.count())
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        pair_count / _PAIRS_PER_BATCH / parallelism
    )
    batch = (
        floor(col("position") * num_partitions / pair_count).cast("int").alias("batch")
    )
    endpoints = with_row_index(pairs, _PAIR_KEYS, "position").select(
        batch, explode(array(*_PAIR_KEYS)).alias("item_id"), "neighbor_id"
    )
    partners = collect_list(nullif("neighbor_id", "item_id")).alias("partners")
    batch_items = endpoints.groupBy("batch", "item_id").agg(partners)
    batch_items = batch_items.hint(
        "broadcast" if pair_count <= _MAX_BROADCAST_PAIRS else "shuffle_hash"
    )
    batch_series = series.select("item_id", "series").join(batch_items, "item_id")
    return batch_series.repartitionById(num_partitions, "batch")


def _compute_pair_distances(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute exact DTW distances. ``pairs`` is read more than once, so materialize it first."""

    def compute_batch_distances(batch: pa.Table) -> pa.Table:
        ids = batch["item_id"].to_pylist()
        partners = batch["partners"].to_pylist()
        series_by_id = dict(
            zip(ids, to_vectors(batch["series"].combine_chunks()), strict=True)
        )
        id_pairs = [
            (item, other)
            for item, others in zip(ids, partners, strict=True)
            for other in others
        ]
        distances = warping.distances(
            [(series_by_id[item], series_by_id[other]) for item, other in id_pairs]
        )
        return pa.table(
            [*np.array(id_pairs, dtype=np.int64).T, distances],
            [*_PAIR_KEYS, "distance"],
        )

    return materialize(
        _batch_pairs(pairs, series)
        .groupBy("batch")
        .applyInArrow(compute_batch_distances, _EDGES_SCHEMA)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor_id", "item_id", "distance"))


def find_similar_items(
    series: DataFrame, k: int = 5, search: NeighborSearchConfig = NeighborSearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each series, with exact DTW distances."""
    if search.block_size < 2 * (k + 1):
        raise ValueError(
            f"Blocks of {search.block_size} are too small for {k} neighbors"
        )
    candidates = _generate_candidates(
        series, k * search.candidates_per_neighbor, search
    )
    evaluated_pairs = materialize(_deduplicate_pairs(candidates))
    edges = _symmetrize_edges(_compute_pair_distances(evaluated_pairs, series))
    while True:
        top_k_edges = materialize(_select_top_k_edges(edges, k))
        top_k_pairs = top_k_edges.select(_PAIR_KEYS)
        two_hop_pairs = top_k_pairs.toDF("item_id", "via").join(
            top_k_pairs.toDF("via", "neighbor_id"), "via"
        )
        new_pairs = materialize(
            _deduplicate_pairs(two_hop_pairs).join(
                evaluated_pairs, _PAIR_KEYS, "left_anti"
            )
        )
        if new_pairs.isEmpty():
            return top_k_edges.select(
                "item_id", "neighbor_rank", "neighbor_id", "distance"
            )
        evaluated_pairs = evaluated_pairs.union(new_pairs)
        # An edge that drops out of an item's top k can never re-enter it, so it is safe to discard.
        edges = top_k_edges.drop("neighbor_rank").union(
            _symmetrize_edges(_compute_pair_distances(new_pairs, series))
        )
