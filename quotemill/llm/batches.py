"""Helpers for vectorized processing of text batches as flat NumPy arrays.

A ragged array is a pair ``(values, bounds)``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Built = TypeVar("Built")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def from_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to a ragged array. Null lists become empty rows."""
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(
        _sizes(lists)
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def iter_batch_slices(column: pa.Array, volume: int) -> Iterator[slice]:
    """Yield row slices that split a column into batches of about ``volume`` bytes or list elements.

    Each row counts as at least 64, which also caps the number of rows per batch.
    """
    starts = sizes_to_bounds(np.maximum(_sizes(column), 64))[:-1]
    batch_bounds = [*run_starts(starts // volume).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(batch_bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (tab through carriage return, and space)."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words64 = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        words64[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    bounds = sizes_to_bounds((lengths[long_spans] - 1) // 8)
    row = bounds_to_row_indices(bounds)
    offset = 8 * (np.arange(len(row)) - bounds[row] + 1)
    span = long_spans[row]
    tail_words = (
        words64[starts[span] + offset]
        & _LOW_BYTES[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(tail_words) + offset.astype(np.uint64)), bounds
    )
    return mix64(hashes)


def batch_function(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, volume: int = 1 << 19
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to batches of about ``volume`` bytes or items."""

    def apply_kernel(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for batch_slice in iter_batch_slices(column, volume):
                yield kernel(column[batch_slice])

    # Mark the UDF as nondeterministic so that filtering on its result doesn't evaluate it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


class PerWorker(Generic[Built]):
    """An object built once per Python worker from broadcast data and reused across its tasks."""

    def __init__(
        self, spark: SparkSession, source: Any, factory: Callable[[Any], Built]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self) -> Built:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
