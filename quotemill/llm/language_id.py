"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language, so different scripts, dialects or genres don't have to
share one mean. A text is assigned the language of the centroid with the highest cosine similarity,
and is rejected if that score is far below what is typical for its language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    stddev_pop,
    xxhash64,
)

from quotemill.llm.batches import (
    batch_function,
    sizes_to_bounds,
    from_bytes,
    row_sums,
    bounds_to_row_indices,
    run_starts,
    iter_batch_slices,
)
from quotemill.llm.documents import text_or_empty, with_fields

UNDETERMINED = "und"

_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_GRAM_SIZES = 3
_BANDS = _FEATURE_BITS + 2
_SLICE_BYTES = 1 << 17
_KMEANS_STEPS = 8

# Fixed-point scale for fractions. Integer sums don't depend on the order of addition.
_WHOLE = 1 << 48

# The 32-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR layout: feature indices, weights and row offsets."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with sublinear TF scaling."""
        weights = (1 + np.log(self.weights)) * idf[self.features]
        norms = np.sqrt(row_sums(weights * weights, self.bounds))
        return replace(self, weights=weights / np.repeat(norms, np.diff(self.bounds)))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Compute dot products with the columns of ``centroids``, one row per vector."""
        products = np.zeros((len(self.bounds) - 1, centroids.shape[1]), np.float32)
        for row, (start, end) in enumerate(
            zip(self.bounds[:-1], self.bounds[1:], strict=True)
        ):
            products[row] = self.weights[start:end] @ centroids.take(
                self.features[start:end], 0
            )
        return products

    def bands(self) -> np.ndarray:
        """Return each vector's length band, defined as the bit length of its feature count."""
        return np.frexp(np.diff(self.bounds))[1]


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets. Non-letters and trailing padding are 0."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    lowered = pc.binary_join_element_wise(lowered, " " * (_GRAM_SIZES - 1), "")
    concatenated = from_bytes(lowered)[0].tobytes().decode()
    points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(points.max(initial=0) + 1, np.uint32)
    letters = [
        point for point in np.flatnonzero(np.bincount(points)) if chr(point).isalpha()
    ]
    lookup[letters] = letters
    return lookup[points], sizes_to_bounds(pc.utf8_length(lowered).to_numpy())


def count_grams(texts: pa.Array) -> Vectors:
    """Count each text's hashed character 1- to 3-grams that contain at least one letter."""
    points, bounds = _letter_code_points(texts)
    dtype = np.uint32 if len(texts) < 1 << 32 - _FEATURE_BITS else np.uint64
    row_bits = bounds_to_row_indices(bounds, dtype) << _FEATURE_BITS
    hashes = np.zeros_like(points)
    keys = []
    for _ in range(_GRAM_SIZES):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + points) * _HASH_MULTIPLIER
        keys.append((row_bits | hashes >> 32 - _FEATURE_BITS)[hashes != 0])
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=dtype) << _FEATURE_BITS
    )
    return Vectors((unique_keys & _FEATURES - 1).astype(np.intp), counts, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per column), their languages and their rejection thresholds by length band."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred``, ``score``, ``rejected`` and the length ``band`` for each text."""
        vectors = count_grams(texts).weighted(self.idf)
        bands = vectors.bands()
        # Append a zero column for "undetermined". argmax only picks it if there are no centroids.
        cosines = np.pad(vectors.cosines(self.centroids), ((0, 0), (0, 1)))
        nearest = np.where(bands > 0, cosines.argmax(axis=1), len(self.languages))
        scores = cosines.max(axis=1).clip(0, 1).astype(np.float64)
        thresholds = np.pad(self.floors, ((0, 1), (0, 0)))[nearest, bands]
        predictions = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        return pa.StructArray.from_arrays(
            [predictions, scores, (bands == 0) | (scores < thresholds), bands],
            ["lang_pred", "score", "rejected", "band"],
        )


def _classify_documents(
    docs: DataFrame, model: LanguageModel, fields: list[str]
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    classify = batch_function(
        lambda texts: LanguageModel(**broadcast_model.value).classify(texts),
        "lang_pred string, score double, rejected boolean, band int",
        _SLICE_BYTES,
    )
    return with_fields(docs, classify(make_valid_utf8(text_or_empty())), fields)


def _language_size(doc_counts: dict[str, int]) -> Column:
    return create_map(*map(lit, chain.from_iterable(doc_counts.items())))[col("lang")]


def _compute_idf(labelled: DataFrame, doc_counts: dict[str, int]) -> np.ndarray:
    """Compute the IDF of each feature, weighting all languages equally.

    Without class balancing, the majority language's n-grams would be down-weighted, and ambiguous
    texts would always be assigned to another language.
    """

    def sum_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _SLICE_BYTES):
                ngrams = count_grams(batch["text"][rows])
                weights = batch["weight"][rows].to_numpy()
                np.add.at(
                    totals, ngrams.features, np.repeat(weights, np.diff(ngrams.bounds))
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    weighted = labelled.select(
        "text", floor(_WHOLE / _language_size(doc_counts)).alias("weight")
    )
    partial_totals = weighted.mapInArrow(
        sum_doc_frequencies, "feature long, total long"
    )
    features, totals = partial_totals.groupBy("feature").sum("total").toArrow().columns
    doc_frequencies = np.zeros(_FEATURES)
    doc_frequencies[features.to_numpy()] = totals.to_numpy() / _WHOLE / len(doc_counts)
    return (1 - np.log(doc_frequencies + 1 / (1 + sum(doc_counts.values())))).astype(
        np.float32
    )


def _spherical_kmeans(batches: list[Vectors], k: int) -> np.ndarray:
    """Fit up to ``k`` centroids (one per column), starting from a round-robin assignment."""
    bounds = sizes_to_bounds([len(batch.bounds) - 1 for batch in batches])
    assignments = np.split(np.arange(bounds[-1]) % k, bounds[1:-1])
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros(_FEATURES * k, np.float32)
        for batch, labels in zip(batches, assignments, strict=True):
            np.add.at(
                sums,
                batch.features * k + labels[bounds_to_row_indices(batch.bounds)],
                batch.weights,
            )
        sums = sums.reshape(_FEATURES, k)
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])
        if not centroids.size:
            break
        assignments = [batch.cosines(centroids).argmax(axis=1) for batch in batches]
    return centroids


def _cluster_language(idf: np.ndarray, k: int, sample: pa.Table) -> pa.Table:
    texts = sample.sort_by("draw")["text"].combine_chunks()
    batches = [
        count_grams(texts[rows]).weighted(idf)
        for rows in iter_batch_slices(texts, _SLICE_BYTES)
    ]
    centroids = [centroid.tobytes() for centroid in _spherical_kmeans(batches, k).T]
    languages = pa.repeat(sample["lang"][0], len(centroids))
    return pa.table({"lang": languages, "centroid": pa.array(centroids, pa.binary())})


def _sample_by_language(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language, filtering by hash before the shuffle."""
    sampled = labelled.where(col("draw") < limit / _language_size(doc_counts))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return sampled.withColumn("place", row_number).where(col("place") <= limit)


def _compute_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, max_stddevs: float, mean_fraction: float
) -> np.ndarray:
    scored = _classify_documents(labelled, model, ["lang_pred", "score", "band"])
    correct = scored.where(col("lang_pred") == col("lang")).groupBy("lang", "band")
    score_stats = sorted(correct.agg(avg("score"), stddev_pop("score")).collect())
    thresholds = np.zeros_like(model.floors)
    for centroid_idx, language in enumerate(model.languages):
        if language_stats := [row[1:] for row in score_stats if row.lang == language]:
            bands, means, stddevs = np.array(language_stats).T
            min_scores = np.minimum(
                means - max_stddevs * stddevs, mean_fraction * means
            )
            thresholds[centroid_idx] = np.interp(
                np.arange(_BANDS), [0, *bands], [0, *min_scores]
            )
    return thresholds


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    max_stddevs: float = 4.0,
    mean_fraction: float = 0.5,
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Centroids are fitted on up to ``sample_per_language`` texts per language, sampled by a hash of
    ``doc_id`` and ``text``. Document frequencies and rejection thresholds use all training rows.
    Each threshold is ``max_stddevs`` standard deviations below the mean cosine similarity for its
    language and length band, capped at ``mean_fraction`` times that mean. If there are no training
    rows, the model has no languages.
    """
    text = make_valid_utf8(text_or_empty())
    sample_key = pmod(xxhash64("doc_id", "text"), _WHOLE) / _WHOLE
    labelled = docs.where(col("lang").isNotNull() & text.rlike(r"\p{L}")).select(
        col("lang").cast("string").alias("lang"),
        text.alias("text"),
        sample_key.alias("draw"),
    )
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    if not doc_counts:
        centroids = np.empty((_FEATURES, 0))
        thresholds = np.empty((0, _BANDS))
        return LanguageModel(np.ones(_FEATURES), centroids, [], thresholds)

    idf = _compute_idf(labelled, doc_counts)
    samples = _sample_by_language(labelled, doc_counts, sample_per_language).groupBy(
        "lang"
    )
    clusters = samples.applyInArrow(
        lambda sample: _cluster_language(idf, centroids_per_language, sample),
        "lang string, centroid binary",
    )
    centroid_rows = sorted(clusters.collect())
    flat_centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    centroids = np.ascontiguousarray(flat_centroids.reshape(-1, _FEATURES).T)
    languages = [row.lang for row in centroid_rows]
    model = LanguageModel(
        idf, centroids, languages, np.zeros((len(centroid_rows), _BANDS))
    )
    return replace(
        model,
        floors=_compute_rejection_thresholds(
            labelled, model, max_stddevs, mean_fraction
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` columns.

    Only ``text`` is used. Rejected texts are still labelled with the nearest language. Null texts
    and texts without letters are labelled ``und``, score 0 and are rejected. A model with no
    languages labels every text ``und``, but rejects only those that are null or have no letters.
    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output.
    Existing columns with these three names are overwritten.
    """
    return _classify_documents(docs, model, ["lang_pred", "score", "rejected"])
