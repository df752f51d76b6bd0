"""Hash word shingles into sets of 64-bit tokens and count the tokens exclusive to one owner."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from quotemill.llm.batches import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    find_runs,
    from_bytes,
    hash_spans,
    is_space,
    mix64,
    bounds_to_row_indices,
    run_starts,
    iter_batch_slices,
    to_bytes,
)

Ragged = tuple[np.ndarray, np.ndarray]

# A token that occurs more often than this in a batch is emitted only once and marked as shared.
_FREQUENCY_THRESHOLD = 4


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``size`` words yields one shingle, and a text with no words yields none.
    """
    data, text_bounds = from_bytes(pc.ascii_lower(texts))
    starts, ends = find_runs(~is_space(data), text_bounds)
    word_bounds = np.searchsorted(starts, text_bounds)
    counts = np.diff(word_bounds)

    # Zero-pad each text so a short text fills a whole shingle without overlapping the next text.
    words = np.zeros(len(starts) + size * (len(texts) + 1), np.uint64)
    words[np.arange(len(starts)) + size * bounds_to_row_indices(word_bounds)] = (
        hash_spans(data, starts, ends)
    )
    window_hashes = words[:-size].copy()
    for offset in range(1, size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += words[offset : offset - size]

    bounds = sizes_to_bounds(np.maximum(counts - size + 1, np.minimum(counts, 1)))
    shift = word_bounds + size * np.arange(len(bounds)) - bounds
    tokens = mix64(
        window_hashes[np.arange(bounds[-1]) + np.repeat(shift[:-1], np.diff(bounds))]
    )
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_new = np.ones(len(tokens) + 1, bool)
    is_new[1:-1] = tokens[1:] != tokens[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return tokens[unique_indices].view(np.int64), np.searchsorted(
        unique_indices, bounds
    )


def _pack(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Serialize the columns into one row of binary values per bucket.

    Spark's per-row shuffle overhead is far larger than the few bytes of a single token.
    """
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    bounds = np.append(run_starts(downcast_ids[order]), len(order))
    serialized = {
        name: to_bytes(values[order], bounds) for name, values in columns.items()
    }
    return pa.table(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **serialized}
    )


def _unpack(table: pa.Table, name: str, dtype: type = np.int64) -> np.ndarray:
    return from_bytes(table[name].combine_chunks())[0].view(dtype)


def _bucket_tokens(
    doc_ids: np.ndarray, owners: np.ndarray, token_sets: Ragged, n_buckets: int
) -> pa.Table:
    """Bucket a batch's tokens by their high 32 bits. The low 32 bits identify them in a bucket."""
    tokens = token_sets[0].view(np.uint64)
    row_ids = bounds_to_row_indices(token_sets[1], np.int32)
    ordered = np.sort(tokens)
    frequent = np.unique(
        ordered[_FREQUENCY_THRESHOLD:][
            ordered[_FREQUENCY_THRESHOLD:] == ordered[:-_FREQUENCY_THRESHOLD]
        ]
    )
    is_rare = ~pc.is_in(pa.array(tokens), pa.array(frequent)).to_numpy(
        zero_copy_only=False
    )

    # Mark frequent tokens as shared by assigning them to a sentinel document of size 0.
    tokens = np.concatenate([tokens[is_rare], frequent])
    row_ids = np.concatenate(
        [row_ids[is_rare], np.full(len(frequent), len(doc_ids), np.int32)]
    )
    metadata = np.pad(
        np.stack([doc_ids, owners, np.diff(token_sets[1])]), ((0, 0), (0, 1))
    )

    bucket_ids = ((tokens >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    row_ids = row_ids[order]
    starts = run_starts(bucket_ids.astype(np.int64) << 32 | row_ids)
    doc_cols = dict(
        zip(("doc_id", "owner", "size"), metadata[:, row_ids[starts]], strict=True)
    )
    packed = _pack(
        bucket_ids[starts],
        count=np.diff(starts, append=len(row_ids)).astype(np.int32),
        **doc_cols
    )
    low_bits = to_bytes(
        tokens.astype(np.uint32)[order], np.append(run_starts(bucket_ids), len(row_ids))
    )
    return packed.append_column("tokens", low_bits)


def _count_bucket(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Count each document's single-owner tokens within one bucket."""
    doc_id, owner, size = (
        _unpack(postings, name) for name in ("doc_id", "owner", "size")
    )
    entries = _unpack(postings, "tokens", np.uint32).astype(np.uint64) << 32
    entries |= bounds_to_row_indices(
        sizes_to_bounds(_unpack(postings, "count", np.int32)), np.uint32
    )
    entries.sort()
    row_ids, tokens = entries.view(np.uint32).reshape(-1, 2).T

    duplicate_idx = np.flatnonzero(tokens[1:] == tokens[:-1])
    left = row_ids[duplicate_idx]
    right = row_ids[duplicate_idx + 1]
    is_shared = (owner[left] != owner[right]) | (size[left] == 0) | (size[right] == 0)
    duplicate_idx = duplicate_idx[
        np.isin(tokens[duplicate_idx], tokens[duplicate_idx[is_shared]])
    ]
    is_exclusive = np.ones(len(tokens), bool)
    is_exclusive[duplicate_idx] = is_exclusive[duplicate_idx + 1] = False

    exclusive_counts = np.bincount(row_ids[is_exclusive], minlength=len(doc_id))
    mask = (exclusive_counts > 0) & (size > 0)
    doc_buckets = mix64(doc_id[mask].view(np.uint64)) % n_buckets
    return _pack(
        doc_buckets,
        doc_id=doc_id[mask],
        size=size[mask],
        private=exclusive_counts[mask],
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    unpacked = pa.table(
        {name: _unpack(counts, name) for name in ("doc_id", "size", "private")}
    )
    totals = unpacked.group_by(["doc_id", "size"], use_threads=False).aggregate(
        [("private", "sum")]
    )
    return totals.rename_columns({"private_sum": "private"})


def count_exclusive_tokens(
    df: DataFrame,
    to_sets: Callable[[pa.Array], Ragged],
    slice_size: int,
    n_buckets: int,
) -> DataFrame:
    """Return a lower bound on each document's number of tokens exclusive to its owner.

    ``df`` has three columns: the document id, its owner, and the input to ``to_sets``, which is
    processed in slices of ``slice_size``. Returns ``doc_id``, the set's ``size`` and ``private``
    (the exclusive token count), omitting documents with a count of 0. Each task handles one of
    ``n_buckets`` token ranges and receives at most a few entries per token from each slice, which
    limits skew from frequent tokens.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch[2], slice_size):
                doc_ids, owners, sources = batch[rows].columns
                postings = _bucket_tokens(
                    doc_ids.to_numpy(), owners.to_numpy(), to_sets(sources), n_buckets
                )
                yield from postings.to_batches()

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_buckets, "bucket").groupBy("bucket")

    postings = df.toDF("doc_id", "owner", "source").mapInArrow(
        emit_postings,
        "bucket int, count binary, doc_id binary, owner binary, size binary, tokens binary",
    )
    counts = group_by_bucket(postings).applyInArrow(
        lambda bucket: _count_bucket(bucket, n_buckets),
        "bucket int, doc_id binary, size binary, private binary",
    )
    return group_by_bucket(counts).applyInArrow(
        _sum_counts, "doc_id long, size long, private long"
    )
