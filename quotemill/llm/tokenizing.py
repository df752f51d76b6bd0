"""Tokenize text using a Hugging Face ``tokenizers`` vocabulary file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from quotemill.llm.batches import PerWorker, batch_function, to_bytes
from quotemill.llm.word_cache import BATCH_BYTES, CACHE_BYTES, WordCache

# Pre-tokenization pattern used by the public word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps whose output is unaffected by first splitting the text at ``word_bounds``.
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]

# The letters below this code point never combine with their neighbors under NFC.
_END_OF_CYRILLIC = 0x530


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [step] if step else []


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether word-by-word encoding is known to match whole-text encoding."""

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    pre_tokenizers = _flatten_steps(definition.get("pre_tokenizer"))
    steps = _flatten_steps(definition.get("normalizer")) + pre_tokenizers
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each mid-word letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letters = filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC)))
    padded = {ord(letter): pre_tokenize(f"a{letter}a") for letter in letters}
    char_map = {
        code: pieces[0][1:-1] for code, pieces in padded.items() if len(pieces) == 1
    }
    return char_map | {ord(" "): pre_tokenize(" a")[0][:-1]}


def open_tokenizer(definition: str, cache_bytes: int = CACHE_BYTES) -> WordCache:
    """Load a tokenizer from its JSON definition and wrap it in a word cache."""
    # Spark allocates one core per task, so stop the library from starting a thread per host core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            row.ids
            for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not supports_wordwise_encoding(json.loads(definition)):
        return WordCache(encode_texts, by_words=False, max_bytes=cache_bytes)

    char_map = _build_normalization_map(tokenizer)
    tokenize = tokenizer.model.tokenize
    is_simple_word = re.compile(f" ?[{''.join(map(chr, char_map)).strip()}]+").fullmatch

    def encode_words(words: list[str]) -> list[list[int]]:
        """Encode words, bypassing preprocessing (3x the model's cost) for simple words."""
        return [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_simple_word(word)
                else encode_texts([word])[0]
            )
            for word in words
        ]

    return WordCache(encode_words, max_bytes=cache_bytes)


class DocumentEncoder:
    """Encodes whole texts and appends ``end_id`` to each. Null text encodes to ``end_id`` only.

    Special token strings are encoded as ordinary text. The tokenizer file is read on the driver
    and broadcast, so executors don't need access to it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self._tokenizer = PerWorker(spark, definition, open_tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids. Call from within a Spark task."""
        token_ids, bounds = self._tokenizer.get().encode(texts)
        return np.insert(token_ids, bounds[1:], self.end_id), bounds + np.arange(
            len(bounds)
        )

    def packed_ids(self, text: Column | str) -> Column:
        """Return token ids as a binary column of little-endian unsigned 32-bit integers."""

        def encode_to_bytes(texts: pa.Array) -> pa.Array:
            token_ids, bounds = self.encode(texts)
            return to_bytes(token_ids.astype("<u4"), bounds)

        return batch_function(encode_to_bytes, "binary", BATCH_BYTES)(text)
