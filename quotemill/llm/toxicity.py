"""Score toxicity with a factorization machine over hashed term features.

Each text is represented as a set of terms: its words and their stems (prefixes of three to eight
letters), which match inflections and compounds. A word or stem emits a second term if it is
repeated and a third if it is also frequent, which separates sustained abuse from a single mention.
The model learns pairwise interactions as well as per-term weights, so an insult combined with a
mention of a group can score higher than either does alone.

Features are binary and not length-normalized, so a single insult has the same weight in long and
short texts. Each term is hashed to a slot in a fixed-size table that stores a weight and latent
factors per slot. To stop the many benign terms in a long text from accumulating, regularization
keeps a slot at zero unless it improves the fit, either alone or through an interaction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from quotemill.llm import factorization
from quotemill.llm.batches import (
    batch_function,
    find_runs,
    from_bytes,
    hash_spans,
    bounds_to_row_indices,
    run_starts,
    iter_batch_slices,
)
from quotemill.llm.documents import text_or_empty
from quotemill.llm.scratch import Scratch

_HASH_BITS = 29
_STEM_LETTERS = range(3, 9)
_SLICE_BYTES = 1 << 19

# Minimum fraction of a text's words for a repeated word or stem to count as frequent.
_FREQUENT_SHARE = 1 / 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_labels`` caps the number of labelled rows sampled."""

    max_labels: int = 200_000
    table_slots: int = 1 << 22
    factors: int = 4
    shard_rows: int = 25_000
    averagings: int = 3
    steps: int = 200
    rate: float = 0.3
    seed: int = 0


def _find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of alphanumeric runs in UTF-8 texts."""
    non_ascii = data[data >= 128].tobytes().decode()
    code_points, inverse = np.unique(
        np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"), return_inverse=True
    )
    is_alnum = np.array([chr(code_point).isalnum() for code_point in code_points], bool)
    in_word = (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    byte_widths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    in_word[data >= 128] = np.repeat(is_alnum[inverse], byte_widths[inverse])
    return find_runs(in_word, bounds)


def _term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, packed (row, hash) keys for all words and stems, and per-row word counts."""
    data, bounds = from_bytes(pc.utf8_lower(texts))
    starts, ends = _find_words(data, bounds)
    word_bounds = np.searchsorted(starts, bounds)
    rows = bounds_to_row_indices(word_bounds, np.uint64) << _HASH_BITS
    keys = [rows | hash_spans(data, starts, ends) >> 64 - _HASH_BITS]

    stem_ends = starts
    for stem_length in range(1, _STEM_LETTERS.stop):
        active = np.flatnonzero(stem_ends < ends)
        rows, starts, ends, stem_ends = (
            array[active] for array in (rows, starts, ends, stem_ends)
        )
        lead_byte = data[stem_ends]
        stem_ends = (
            stem_ends
            + 1
            + (lead_byte >= 0xC0)
            + (lead_byte >= 0xE0)
            + (lead_byte >= 0xF0)
        )
        if stem_length in _STEM_LETTERS:
            keys.append(rows | ~hash_spans(data, starts, stem_ends) >> 64 - _HASH_BITS)
    return np.sort(np.concatenate(keys)).view(np.int64), np.diff(word_bounds)


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed terms as a ragged array. Words are alphanumeric runs."""
    keys, n_words = _term_occurrences(texts)
    first_indices = run_starts(keys)
    keys, counts = keys[first_indices], np.diff(first_indices, append=len(keys))
    rows = keys >> _HASH_BITS
    hashes = keys & (1 << _HASH_BITS) - 1
    levels = [
        counts >= cutoff
        for cutoff in (1, 2, np.maximum(n_words * _FREQUENT_SHARE, 2)[rows])
    ]
    key_indices, level = np.nonzero(np.column_stack(levels))
    terms = hashes[key_indices] * len(levels) + level
    return terms.astype(np.int32), np.searchsorted(
        rows[key_indices], np.arange(len(texts) + 1)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse parameter table: one row for each of the nonzero ``slots``, then the bias."""

    table_slots: int
    slots: np.ndarray
    parameters: np.ndarray

    @classmethod
    def from_table(cls, table: np.ndarray) -> "ToxicityModel":
        """Build a model from a dense table with one row per slot and a final bias row."""
        slots = np.flatnonzero(table[:-1].any(axis=1)).astype(np.int32)
        return cls(len(table) - 1, slots, table[np.append(slots, -1)])

    def table(self) -> np.ndarray:
        """Return the dense parameter table. Inverse of ``from_table``."""
        table = np.zeros((self.table_slots + 1, self.parameters.shape[1]), np.float32)
        table[np.append(self.slots, -1)] = self.parameters
        return table

    def features(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each row's terms to indices into ``parameters``, dropping terms in all-zero slots."""
        slots = pa.array(terms % self.table_slots)
        param_indices = (
            pc.index_in(slots, pa.array(self.slots)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(param_indices >= 0)
        return param_indices[matched], np.searchsorted(matched, bounds)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability that each text is toxic."""
        features = self.features(*hashed_terms(texts))
        return pa.array(factorization.predict(self.parameters, *features))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts, using a broadcast join to avoid shuffling the corpus."""
    binarized = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    deduped = binarized.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = xxhash64("doc_id", lit(config.seed))
    sample = deduped.orderBy(sample_key, "doc_id").limit(config.max_labels)
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.join(broadcast(sample), "doc_id")


def _hash_shard(
    batches: Iterator[pa.RecordBatch], table_slots: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the examples' hashed feature slots and labels, sorted by ``doc_id``."""
    doc_ids, features, labels = [], [], []
    for batch in batches:
        doc_ids += batch["doc_id"].to_pylist()
        labels += batch["toxic"].to_pylist()
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
            terms, bounds = hashed_terms(batch["text"][row_slice])
            features += np.split(terms % table_slots, bounds[1:-1])
    order = sorted(range(len(doc_ids)), key=doc_ids.__getitem__)
    return [features[row] for row in order], np.array(labels)[order]


def _fit_and_average(
    shards: DataFrame,
    model: ToxicityModel,
    config: TrainingConfig,
    seed: int,
    scratch: Scratch,
) -> ToxicityModel:
    """Fit each shard from the same initial model and average the parameters by row count.

    Feature hashing runs inside the training task because raw text is smaller than its terms.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = _hash_shard(batches, model.table_slots)
        args = config.steps, config.rate, seed
        fitted = ToxicityModel.from_table(
            factorization.fit(model.table(), features, labels, *args)
        )
        payload = {
            "slots": [fitted.slots.tobytes()],
            "parameters": [fitted.parameters.tobytes()],
        }
        yield pa.record_batch({"rows": [len(labels)], **payload})

    models = shards.groupBy("shard").applyInArrow(
        fit, "rows long, slots binary, parameters binary"
    )
    results = sorted(scratch.table(models).collect())
    mean = np.zeros_like(model.table())
    total_rows = sum(result.rows for result in results)
    for n_rows, slots, parameters in results:
        shard_params = np.frombuffer(parameters, np.float32).reshape(-1, mean.shape[1])
        mean[np.append(np.frombuffer(slots, np.int32), -1)] += shard_params * (
            n_rows / total_rows
        )
    return ToxicityModel.from_table(mean)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Up to ``config.max_labels`` labels are sampled by a hash of ``doc_id``. Null ids and null labels
    are ignored, and conflicting labels resolve to toxic. With no positive labels, the model
    classifies everything as non-toxic.
    """
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(_sample_examples(docs, labels, config))
        n_toxic, n_clean = examples.agg(
            *(count_if(col("toxic") == x) for x in (1, 0))
        ).first()
        bias = np.zeros((1, 1 + config.factors), np.float32)
        bias[0, 0] = np.log((n_toxic + 1) / (n_clean + 2))
        model = ToxicityModel(config.table_slots, np.empty(0, np.int32), bias)
        if not n_toxic:
            return model

        shard_id = pmod(F.hash("doc_id"), -(-(n_toxic + n_clean) // config.shard_rows))
        shards = examples.withColumn("shard", shard_id)
        for iteration in range(config.averagings):
            model = _fit_and_average(
                shards, model, config, config.seed + iteration, scratch
            )
        return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``), based only on ``text``.

    Null or empty text scores the same as text with no known terms. Long texts are not truncated.
    Every row is scored, including duplicates, and empty input produces empty output. Existing
    ``score`` and ``predicted`` columns are overwritten. Does not shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    score_udf = batch_function(
        lambda texts: ToxicityModel(**model_bc.value).score(texts), "double"
    )
    scored = docs.withColumn("score", score_udf(make_valid_utf8(text_or_empty())))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
