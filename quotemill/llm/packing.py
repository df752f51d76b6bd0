"""Best-fit bin packing of document chunks into fixed-length training sequences.

Each bulk-synchronous step processes all pending chunks and all gaps (unused sequence capacity):

1. Range-sort chunks and gaps together by descending length, with gaps first on ties.
2. Apply bracket matching in that order: a gap is an opening bracket and a chunk is a closing one.
   This pairs each chunk with the smallest gap it fits that no earlier-ranked chunk has taken.
   Matching brackets are adjacent at the same depth, so each depth is processed independently.
3. Assign the largest unmatched chunks to new sequences, opening only as many as the lower bound
   requires.
4. Shrink each gap by the length assigned to it, and defer the remaining chunks to the next step.

Lengths are bounded by the capacity and a depth has at most two rows per length, so neither the rows
per depth nor the counts collected to the driver grow with the corpus. A typical corpus takes about
ten steps.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.llm.documents import get_document_texts
from quotemill.llm.scratch import Scratch
from quotemill.llm.tokenizing import DocumentEncoder, vocabulary_path
from quotemill.session import materialize

_ID_BYTES = 4
_GAP, _PIECE = 1, -1
_RUN_KEYS = ["part", "length", "bracket"]

# Only open sequences for chunks longer than this fraction of the largest. Opening them for all
# chunks at once would use up the small chunks early, leaving none to fill the last small gaps.
_OPENING_SHARE = 0.25


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing
    the end token. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_documents``), and other columns are ignored.
    """
    encoded = get_document_texts(docs).select(
        "doc_id", encoder.packed_ids("text").alias("ids")
    )
    chunk_bytes = capacity * _ID_BYTES
    starts = sequence(lit(1), F.length("ids"), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substr("ids", start, lit(chunk_bytes)))
    return encoded.select("doc_id", posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def min_sequences_needed(
    chunks: Counter, gaps: Counter, capacity: int, min_length: int = 1
) -> int:
    """Return a lower bound on the new sequences needed for chunks of at least ``min_length``.

    Both counters map length to count. For each length, the chunks at least that long must fit, by
    both total size and count, into the gaps at least that long plus the new sequences.
    """
    lengths = np.arange(capacity + 1)
    counts = np.array(
        [[counter[size] for size in lengths.tolist()] for counter in (chunks, gaps)]
    )
    chunk_suffix_sums, gap_suffix_sums = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    excess_tokens = ((counts[0] - counts[1]) * lengths)[::-1].cumsum()[::-1]
    lower_bound = 0
    for length in (length for length in chunks if length >= min_length):
        excess_chunks = (
            chunk_suffix_sums[length] - gap_suffix_sums[length::length].sum()
        )
        size_bound = -(-excess_tokens[length] // capacity)
        lower_bound = max(
            lower_bound, size_bound, -(-excess_chunks // (capacity // length))
        )
    return int(lower_bound)


@dataclass(frozen=True)
class _PackingStep:
    """A single packing step, planned from the length histograms of pending chunks and gaps."""

    capacity: int
    pieces: Counter
    gaps: Counter
    next_sequence: int

    @cached_property
    def largest(self) -> int:
        return max(self.pieces)

    @cached_property
    def opened(self) -> int:
        min_length = int(self.largest * _OPENING_SHARE) + 1
        return min_sequences_needed(self.pieces, self.gaps, self.capacity, min_length)

    def _most_slots(self) -> int:
        """Return a per-gap slot limit high enough to give every chunk a slot, if space allows."""
        limit, gap_slots = 1, [
            (size // self.largest, count) for size, count in self.gaps.items()
        ]
        n_pending = self.pieces.total()
        while (
            limit < self.capacity
            and sum(min(slots, limit) * n for slots, n in gap_slots) < n_pending
        ):
            limit *= 2
        return limit

    def _offers(self, gaps: DataFrame) -> DataFrame:
        """Convert gaps to slots, splitting those that can fit the largest chunk several times."""
        available_slots = greatest(floor(col("length") / self.largest), lit(1))
        n_slots = least(available_slots, lit(self._most_slots()))
        remainder = col("length") - (n_slots - 1) * self.largest
        return gaps.withColumn("slot", explode(sequence(lit(1), n_slots))).select(
            "sequence_id",
            "offset",
            when(col("slot") < n_slots, self.largest)
            .otherwise(remainder)
            .alias("length"),
            lit(_GAP).alias("bracket"),
        )

    def _depths(self, brackets: DataFrame) -> DataFrame:
        """Range-sort the brackets and add their ``rank`` and nesting ``depth``."""
        sort_keys = desc("length"), desc("bracket"), "sequence_id", "doc_id", "piece"
        position_cols = {
            "part": spark_partition_id(),
            "rank": monotonically_increasing_id(),
        }
        ranked = materialize(brackets.orderBy(*sort_keys).withColumns(position_cols))
        runs = ranked.groupBy(*_RUN_KEYS).agg(F.min("rank"), F.count("*")).collect()

        depth, bases = 0, []
        for partition_id, length, bracket, min_rank, count in sorted(
            runs, key=lambda run: run[3]
        ):
            bases.append(
                (
                    partition_id,
                    length,
                    bracket,
                    depth + (bracket == _GAP) - bracket * min_rank,
                )
            )
            depth += bracket * count
        schema = schemas.record(**dict.fromkeys([*_RUN_KEYS, "base"], schemas.LONG))
        with_base = ranked.join(
            broadcast(create_local_df(ranked.sparkSession, schema, bases)), _RUN_KEYS
        )
        return with_base.withColumn("depth", col("base") + col("bracket") * col("rank"))

    def _match(self, brackets: DataFrame) -> DataFrame:
        """Assign chunks the ``sequence_id`` and ``offset`` of a matching gap or a new sequence."""
        depth_window = Window.partitionBy("depth").orderBy("rank")
        matched_gap = {
            name: lag(name).over(depth_window) for name in ("sequence_id", "offset")
        }
        # An unmatched chunk is the first row at its depth, and these depths count down from 0.
        new_index = floor(-col("depth") / (self.capacity // self.largest))
        new_id = when(new_index < self.opened, self.next_sequence + new_index)
        return brackets.withColumns(
            {
                "sequence_id": coalesce(
                    "sequence_id", matched_gap["sequence_id"], new_id
                ),
                "offset": coalesce("offset", matched_gap["offset"], lit(0)),
            }
        )

    def _fill(self, matched: DataFrame) -> DataFrame:
        """Compute offsets for each sequence's new chunks and emit a row for any remaining gap."""
        is_chunk = col("bracket") == _PIECE
        # Pending chunks have a null sequence_id. Salt them by their own ids to avoid partition skew.
        salt = when(col("sequence_id").isNull(), xxhash64("doc_id", "piece"))
        window = Window.partitionBy("sequence_id", "apart").orderBy("rank")
        positioned = matched.withColumn("apart", salt).withColumns(
            {
                "end": col("offset")
                + F.sum(col("length") * is_chunk.cast("int")).over(window),
                "is_last": lead("rank").over(window).isNull()
                & col("sequence_id").isNotNull(),
            }
        )
        chunk = struct(
            "doc_id", "piece", "length", (col("end") - col("length")).alias("offset")
        )
        gap = struct(
            lit(None).alias("doc_id"),
            lit(None).alias("piece"),
            (self.capacity - col("end")).alias("length"),
            col("end").alias("offset"),
        )
        has_gap = col("is_last") & (col("end") < self.capacity)
        rows = array_compact(array(when(is_chunk, chunk), when(has_gap, gap)))
        return positioned.select("sequence_id", inline(rows))

    def run(self, pending: DataFrame, gaps: DataFrame) -> DataFrame:
        """Return assigned chunks, pending chunks (no ``sequence_id``) and gaps (no ``doc_id``)."""
        chunks = pending.select(
            "doc_id", "piece", "length", lit(_PIECE).alias("bracket")
        )
        brackets = chunks.unionByName(self._offers(gaps), allowMissingColumns=True)
        return self._fill(self._match(self._depths(brackets)))


def _count_lengths(pending_and_gaps: DataFrame) -> tuple[Counter, Counter]:
    """Return the length histograms of the pending chunks and of the gaps."""
    counts = Counter(), Counter()
    for is_gap, length, count in (
        pending_and_gaps.groupBy(isnull("doc_id"), "length").count().collect()
    ):
        counts[is_gap][length] = count
    return counts


def pack_best_fit(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row of ``chunk_documents`` a ``sequence_id`` and an ``offset`` in that sequence.

    Other columns are passed through and are not used in the packing steps. Ties on length are broken
    by ``doc_id`` and ``piece``, so the result doesn't depend on partitioning. Empty input gives
    empty output.
    """
    assignment_cols = {
        "sequence_id": lit(None).cast("long"),
        "offset": lit(None).cast("long"),
    }
    is_gap = col("doc_id").isNull()
    is_pending = col("sequence_id").isNull()
    with Scratch(chunks.sparkSession) as scratch:
        staged = scratch.table(chunks.drop(*assignment_cols))
        states = [
            staged.select("doc_id", "piece", "length").withColumns(assignment_cols)
        ]
        n_sequences = 0
        while (counts := _count_lengths(states[-1].where(is_pending | is_gap)))[0]:
            step = _PackingStep(capacity, *counts, n_sequences)
            if step.largest > capacity or min(step.pieces) < 1:
                raise ValueError(
                    f"A piece is empty or too long: a sequence holds {capacity} ids"
                )
            state = step.run(states[-1].where(is_pending), states[-1].where(is_gap))
            states.append(scratch.table(state))
            n_sequences += step.opened
        assigned = reduce(DataFrame.unionByName, states).where(~is_gap & ~is_pending)
        return materialize(staged.join(assigned.drop("length"), ["doc_id", "piece"]))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_best_fit`` with the word-level vocabulary, replacing token ids with a checksum."""
    vocabulary = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    chunks = chunk_documents(
        docs, DocumentEncoder(docs.sparkSession, vocabulary, end_id=1)
    )
    return pack_best_fit(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_best_fit`` output into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.reduce("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
