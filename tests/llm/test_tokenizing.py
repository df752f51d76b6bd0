import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm.tokenizing import (
    DocumentEncoder,
    supports_wordwise_encoding,
    open_tokenizer,
    vocabulary_path,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

EDGE_CASE_TEXT = st.text("aZs'tl1.,=é ß\n\t\x1c\x85\xa0   　̸́Σİ中🙂")


@cache
def tokenizer(name):
    hf_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@cache
def by_words(name):
    return open_tokenizer(Path(vocabulary_path(name)).read_text(), cache_bytes=200)


def reference_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def split_token_ids(token_ids, offsets):
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(EDGE_CASE_TEXT | st.text() | st.none(), min_size=1, max_size=8))
def test_wordwise_encoding_matches_full_text_encoding(name, texts):
    for _ in range(2):
        encoded = split_token_ids(*by_words(name).encode(pa.array(texts, pa.string())))
        assert encoded == [reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_character_token_ids_match_reference_tokenizer(name):
    texts = [f"{c} {c}x x{c} {c}{c}{chr(ord(c) + 1)}" for c in map(chr, range(0x600))]
    encoded = split_token_ids(*by_words(name).encode(pa.array(texts)))
    assert encoded == [reference_token_ids(name, text) for text in texts]


def test_falls_back_to_full_text_when_wordwise_encoding_is_unsupported(spark, tmp_path):
    definition = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_text())
    assert supports_wordwise_encoding(definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not supports_wordwise_encoding(definition)

    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(definition))
    encoded = split_token_ids(
        *DocumentEncoder(spark, str(path), end_id=7).encode(pa.array(EDGE_CASE_TEXTS))
    )
    assert encoded == [
        [*reference_token_ids(str(path), text), 7] for text in EDGE_CASE_TEXTS
    ]
