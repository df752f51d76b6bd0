"""Byte-level byte pair encoding (BPE), implemented as a tree reduction.

Encodings form a monoid: joining two gives the encoding of their concatenated bytes. A piece of
text can therefore be encoded by encoding each half and joining the results.

A join re-encodes only a window of tokens around the boundary. This works because a token sequence
is a valid BPE encoding if and only if each adjacent pair is unchanged when re-encoded on its own.
If the re-encoded window keeps its first and last tokens, every adjacent pair either already existed
or lies within the new window, so the whole sequence is valid. The window doubles until this holds.

Spark parallelizes across documents. Tokens never merge across matches of the split pattern, so
encoded pieces are simply concatenated. Identical subtrees are encoded once per worker and cached.
"""

import base64
import heapq
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.llm.batches import (
    PerWorker,
    batch_function,
    from_bytes,
    from_lists,
    to_bytes,
    to_lists,
)
from quotemill.llm.documents import text_or_empty, with_fields
from quotemill.llm.word_cache import BATCH_BYTES, WordCache

Tokens = tuple[bytes, ...]

# Pre-tokenization regex used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_MAX_ENTRY_BYTES = 64
_CACHE_MAX_NODES = 1 << 17
_LEAF_IDS = 1 << 16


class MergeTree:
    """BPE encoder and decoder for a single table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._spellings = pa.array(self._tokens, pa.large_binary())
        self._short_node = lru_cache(_CACHE_MAX_NODES)(self._node)
        self._short_window = lru_cache(_CACHE_MAX_NODES)(self.merge)
        self._words = WordCache(self._encode_texts, by_words=pattern == SPLIT_PATTERN)

    def merge(self, data: bytes) -> Tokens:
        """Encode bytes by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
        size, get_rank = len(data), self._ranks.get
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        pairs = [
            (get_rank(data[pos : pos + 2]), pos, pos + 1, pos + 2)
            for pos in range(size - 1)
        ]
        pairs = sorted(pair for pair in pairs if pair[0] is not None)
        while pairs:
            _, start, boundary, end = heapq.heappop(pairs)
            if end_of[start] != boundary or end_of[boundary] != end:
                continue
            end_of[start], end_of[boundary], start_of[end] = end, 0, start
            if start and (rank := get_rank(data[start_of[start] : end])) is not None:
                heapq.heappush(pairs, (rank, start_of[start], start, end))
            if end < size and (rank := get_rank(data[start : end_of[end]])) is not None:
                heapq.heappush(pairs, (rank, start, end, end_of[end]))
        spans = enumerate(end_of[:size])
        return tuple(
            self._tokens[get_rank(data[start:end])] for start, end in spans if end
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            data = b"".join(left[-n_left:] + right[:n_right])
            window = (
                self._short_window
                if len(data) <= _CACHE_MAX_ENTRY_BYTES
                else self.merge
            )(data)
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _node(self, data: bytes) -> Tokens:
        if len(data) == 1:
            return (data,)
        middle = len(data) // 2
        encode_child = self._short_node
        if middle > _CACHE_MAX_ENTRY_BYTES:
            # Align the split so that tokens in a long run of one character line up on both sides.
            middle = middle - middle % _CACHE_MAX_ENTRY_BYTES
            encode_child = self._node
        return self.join(encode_child(data[:middle]), encode_child(data[middle:]))

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        ranks = self._ranks
        return [
            [
                ranks[token]
                for piece in map(str.encode, self._pattern.findall(text))
                for token in ((piece,) if piece in ranks else self._node(piece))
            ]
            for text in texts
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        return to_lists(*self._words.encode(texts))

    def _spell(self, ids: pa.Array) -> pa.Array:
        """Look up the bytes for each token ID, splitting large inputs recursively."""
        if len(ids) <= _LEAF_IDS:
            return self._spellings.take(ids)
        middle = len(ids) // 2
        return pa.concat_arrays([self._spell(ids[:middle]), self._spell(ids[middle:])])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, skipping null and unknown IDs."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        data, token_bounds = from_bytes(self._spell(pc.if_else(in_range, ids, None)))
        return to_bytes(data, token_bounds[from_lists(id_lists)[1]])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs for each text and the bytes decoded from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file in which each line has a Base64 token and its rank (also its token ID)."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some byte has no rank")
    return ranks


class BytePairCodec:
    """BPE encoder and decoder for DataFrame columns, using a rank file and no special tokens.

    Each row is processed independently, regardless of duplicates or other columns, and empty input
    gives empty output. Null texts and ID lists are treated as empty, and texts are never truncated.
    Output columns overwrite existing columns with the same names. No shuffle is required.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        tree_args = read_ranks(ranks_path), pattern
        self._tree = PerWorker(spark, tree_args, lambda args: MergeTree(*args))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""
        encode_udf = batch_function(
            lambda texts: self._tree.get().encode(texts), "array<int>", BATCH_BYTES
        )
        return docs.withColumn("token_ids", encode_udf(text_or_empty()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, skipping null and unknown IDs."""
        decode_udf = batch_function(
            lambda id_lists: self._tree.get().decode(id_lists), "binary"
        )
        return df.withColumn(
            "decoded", decode_udf(col("token_ids").cast("array<long>"))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single pass through the Python workers."""
        round_trip_udf = batch_function(
            lambda texts: self._tree.get().round_trip(texts),
            "token_ids array<int>, decoded binary",
            BATCH_BYTES,
        )
        return with_fields(
            docs, round_trip_udf(text_or_empty()), ["token_ids", "decoded"]
        )
