"""Document fingerprints from a locally consistent parse.

A text's bytes are parsed level by level until one symbol is left. At each level, runs of equal
symbols are first collapsed into one symbol. Deterministic coin tossing (Cole and Vishkin) then
reduces the symbols to six colors such that neighbors still differ, and a phrase starts at each
local minimum of the colors. A phrase's hash (its ``name``) becomes its symbol at the next level.

A phrase boundary depends only on the five symbols before it and the one after. A passage is thus
parsed into the same phrases regardless of its position, except for a few at its ends on each level.

A fingerprint is the hash of the whole text followed by a MinHash sketch of its phrase hashes, all
hex-encoded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    inline,
    lit,
    reduce,
    regexp_extract_all,
    struct,
    substr,
    try_divide,
    when,
    zip_with,
)

from quotemill.llm.batches import (
    GOLDEN_GAMMA,
    batch_function,
    sizes_to_bounds,
    from_bytes,
    mix64,
    bounds_to_row_indices,
    to_bytes,
    to_lists,
)
from quotemill.llm.documents import text_or_empty

SKETCH_BINS = 128

# Phrases below this level are a few characters long, so any two texts in a language share them.
MIN_LEVEL = 2

_NAME_DIGITS, _BIN_DIGITS = 16, 4
_COIN_TOSS_ROUNDS = 4
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))
_SENTINEL_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Level:
    """One parse level of a batch of texts: phrase hashes and their byte offsets in the batch.

    The phrases of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    names: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def _firsts(self) -> np.ndarray:
        return self.bounds[:-1][np.diff(self.bounds) > 0]

    def _grouped(self, cut_points: np.ndarray, hashes: np.ndarray) -> "Level":
        return Level(
            hashes, self.starts[cut_points], np.searchsorted(cut_points, self.bounds)
        )

    def without_runs(self) -> "Level":
        """Collapse each run of equal hashes into one hash, so that adjacent symbols differ."""
        is_start = np.ones(len(self.names), bool)
        is_start[1:] = self.names[1:] != self.names[:-1]
        is_start[self._firsts()] = True
        cut_points = np.flatnonzero(is_start)
        hashes = self.names[cut_points]
        run_lengths = np.diff(cut_points, append=len(is_start))
        runs = np.flatnonzero(run_lengths > 1)
        hashes[runs] = mix64(hashes[runs] ^ mix64(~run_lengths[runs].view(np.uint64)))
        return self._grouped(cut_points, hashes)

    def colors(self) -> np.ndarray:
        """Color the symbols by deterministic coin tossing.

        Each new color encodes the position and value of the lowest bit that differs from the left
        neighbor's color. The first symbol of a text uses position 0.
        """
        colors, text_starts = self.names, self._firsts()
        for _ in range(_COIN_TOSS_ROUNDS):
            diff_bits = colors ^ np.roll(colors, 1)
            diff_bits[text_starts] = 1
            lowest_bit = diff_bits & -diff_bits
            colors = 2 * np.bitwise_count(lowest_bit - 1) + (colors & lowest_bit != 0)
        return colors

    def parents(self) -> "Level":
        """Build the next level. A phrase has at least two symbols, unless its text has only one."""
        colors = self.colors()
        text_starts = self._firsts()
        is_start = np.zeros(len(colors) + 1, bool)
        is_start[1:-2] = (colors[1:-1] < colors[:-2]) & (colors[1:-1] < colors[2:])
        is_start[text_starts - 1] = is_start[text_starts + 1] = False
        is_start[text_starts] = True
        cut_points = np.flatnonzero(is_start)

        sizes = np.diff(cut_points, append=len(colors))
        hashes = self.names[cut_points]
        active = np.flatnonzero(sizes > 1)
        offset = 1
        while len(active):
            hashes[active] = (
                hashes[active] * GOLDEN_GAMMA + self.names[cut_points[active] + offset]
            )
            offset += 1
            active = active[sizes[active] > offset]
        return self._grouped(cut_points, np.where(sizes > 1, mix64(hashes), hashes))


def parse(texts: pa.Array, min_level: int = MIN_LEVEL) -> Iterator[Level]:
    """Yield the parse levels from ``min_level`` until every text is a single phrase.

    A text that is reduced to one phrase earlier keeps the same hash at all higher levels.
    """
    data, bounds = from_bytes(texts)
    level = Level(_BYTE_HASHES[data], np.arange(len(data), dtype=np.int32), bounds)
    for _ in range(min_level):
        level = level.without_runs().parents()
    yield level
    while np.diff(level.bounds).max() > 1:
        level = level.without_runs().parents()
        yield level


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text."""
    min_hashes = np.full((len(texts), SKETCH_BINS), _SENTINEL_HASH)
    for level in parse(texts):
        bins = bounds_to_row_indices(level.bounds) * SKETCH_BINS + (
            level.names % SKETCH_BINS
        ).view(np.int64)
        np.minimum.at(min_hashes.reshape(-1), bins, level.names)
    root_hashes = np.zeros((len(texts), 1), ">u8")
    root_hashes[np.diff(level.bounds) > 0, 0] = level.names
    sketch = np.where(
        min_hashes == _SENTINEL_HASH, 0, mix64(min_hashes) % 0xFFFF + 1
    ).astype(">u2")
    hex_digits = (
        np.hstack([root_hashes.view(np.uint8), sketch.view(np.uint8)])
        .tobytes()
        .hex()
        .encode()
    )
    bounds = np.arange(len(texts) + 1) * (len(hex_digits) // len(texts))
    return to_bytes(np.frombuffer(hex_digits, np.uint8), bounds).cast(pa.string())


def list_phrases(texts: pa.Array, min_level: int = MIN_LEVEL) -> pa.Array:
    """List each text's phrases, from ``min_level`` up to the whole text."""
    text_bounds = from_bytes(texts)[1]
    is_active = np.ones(len(texts), bool)
    phrase_data = []
    for level_index, level in enumerate(parse(texts, min_level), min_level):
        row_indices = bounds_to_row_indices(level.bounds)
        lengths = np.diff(level.starts, append=text_bounds[-1])
        starts = level.starts - text_bounds[row_indices]
        hashes = level.names.view(np.int64)
        fields = np.stack(
            [
                row_indices,
                np.full(len(row_indices), level_index),
                starts,
                lengths,
                hashes,
            ]
        )
        phrase_data.append(fields[:, is_active[row_indices]])
        is_active = np.diff(level.bounds) > 1
    phrase_data = np.hstack(phrase_data)
    row_indices, *fields = phrase_data[:, np.argsort(phrase_data[0], kind="stable")]
    records = pa.StructArray.from_arrays(fields, ["level", "start", "length", "name"])
    return to_lists(
        records, sizes_to_bounds(np.bincount(row_indices, minlength=len(texts)))
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text column. Null or empty text yields all zeros."""
    return batch_function(fingerprint_texts, "string", volume=1 << 17)(text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts (including two empty ones), close to 0 for unrelated texts, and
    null if either fingerprint is null.
    """
    empty_bin = "0" * _BIN_DIGITS

    def extract_bins(fingerprint_col: Column | str) -> Column:
        sketch = substr(fingerprint_col, lit(_NAME_DIGITS + 1))
        return regexp_extract_all(sketch, lit("." * _BIN_DIGITS), 0)

    def compare_bins(left_bin: Column, right_bin: Column) -> Column:
        return when(left_bin != right_bin, 0).when(left_bin != empty_bin, 1)

    def count_matches(acc: Column, is_match: Column) -> Column:
        return struct(
            (acc["equal"] + is_match).alias("equal"), (acc["all"] + 1).alias("all")
        )

    return reduce(
        array_compact(zip_with(extract_bins(left), extract_bins(right), compare_bins)),
        struct(lit(0).alias("equal"), lit(0).alias("all")),
        count_matches,
        lambda acc: coalesce(try_divide(acc["equal"], acc["all"]), lit(1.0)),
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle.

    Each row is fingerprinted independently, regardless of duplicates or other columns, and empty
    input returns no rows. Null text is treated as empty, and texts are never truncated.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))


def phrases(docs: DataFrame, min_level: int = MIN_LEVEL) -> DataFrame:
    """Return one row per phrase with ``doc_id``, ``level``, ``start``, ``length`` and ``name``.

    ``start`` and ``length`` are in bytes, and ``name`` is the phrase hash. Phrases grow about
    threefold per level. Group higher-level phrases by ``name`` to find passages shared between
    documents. Null or empty text has no phrases.
    """
    phrases_udf = batch_function(
        lambda texts: list_phrases(texts, min_level),
        "array<struct<level long, start long, length long, name long>>",
        volume=1 << 17,
    )
    phrases_df = docs.select("doc_id", phrases_udf(text_or_empty()).alias("phrases"))
    return phrases_df.select("doc_id", inline("phrases"))
