"""Cache token IDs per distinct word, for tokenizers that never merge across word boundaries."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from quotemill.llm.batches import (
    from_bytes,
    from_lists,
    is_space,
    iter_batch_slices,
    to_bytes,
)

# Batch size for ``WordCache.encode``, large enough to amortize re-indexing the cached words.
BATCH_BYTES = 6 << 20
CACHE_BYTES = 32 << 20

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where a letter/digit/punctuation pre-tokenizer always splits.

    Boundaries fall between an ASCII letter and an ASCII non-letter, and before ASCII whitespace
    unless it might continue a whitespace run. Omitting a boundary is always safe.
    """
    letter_mask = (data | 32) - np.uint8(ord("a")) < 26
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space_mask[1:] & (data[:-1] > 32)) | (
        letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 128)
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 128)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts word by word, caching up to ``max_bytes`` of words and their token IDs.

    If ``by_words`` is false, texts are passed to ``encode_texts`` without splitting.
    """

    def __init__(
        self,
        encode_texts: Callable[[list[str]], list[Sequence[int]]],
        by_words: bool = True,
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_texts = encode_texts
        self._by_words = by_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Nulls are treated as empty texts."""
        data, text_offsets = from_bytes(texts)
        word_offsets = (
            word_bounds(data, text_offsets)
            if self._by_words
            else np.unique(text_offsets)
        )
        cache_indices = self._learn(to_bytes(data, word_offsets))
        token_ids, token_offsets = from_lists(self._ids.take(cache_indices))
        self._shrink()
        return token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        cached_count = len(self._words)
        indexed = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = indexed.dictionary[cached_count:]
        id_chunks = [self._ids]
        for batch_slice in iter_batch_slices(new_words, 1 << 18):
            texts = [
                word.decode(errors="replace")
                for word in new_words[batch_slice].to_numpy(False)
            ]
            id_chunks.append(pa.array(self._encode_texts(texts), self._ids.type))
        self._words, self._ids = indexed.dictionary, pa.concat_arrays(id_chunks)
        return indexed.indices[cached_count:]

    def _shrink(self) -> None:
        """Evict the newest entries until the cache fits, as frequent words tend to appear early."""
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            new_size = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
