import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quotemill.llm.fingerprints import (
    fingerprint,
    fingerprint_texts,
    estimate_similarity,
    list_phrases,
    parse,
    phrases,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)


def generate_text(seed, num_words):
    return " ".join(generate_words(random.Random(seed), num_words))


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=80) | st.text(), min_size=1, max_size=8))
def test_fingerprints_are_independent_of_batching(texts):
    batched = fingerprint_texts(pa.array(texts)).to_pylist()
    assert batched == [fingerprint_texts(pa.array([text]))[0].as_py() for text in texts]
    assert len(set(batched)) == len(set(texts))


def test_deterministic_coin_tossing_produces_valid_six_coloring():
    for level in parse(pa.array([generate_text(0, 3000)]), min_level=0):
        colors = level.without_runs().colors()
        assert colors.max() < 6 and np.all(colors[1:] != colors[:-1])


def test_interior_phrases_are_shift_invariant():
    passage = generate_text(1, 2000)
    texts = [passage] + [
        generate_text(2, 200)[:offset] + passage + generate_text(offset, 50)
        for offset in (1, 2, 777)
    ]
    original_phrases, *shifted_phrase_lists = list_phrases(
        pa.array(texts), min_level=1
    ).to_pylist()
    for offset, shifted_phrases in zip((1, 2, 777), shifted_phrase_lists, strict=True):
        aligned = {
            (p["level"], p["start"] - offset, p["length"], p["name"])
            for p in shifted_phrases
        }
        missing_levels = [
            p["level"] for p in original_phrases if tuple(p.values()) not in aligned
        ]
        assert np.bincount(missing_levels).max() <= 8


def test_phrases_partition_text_without_hash_collisions(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(3, 300), "x " + generate_text(3, 300)]
        )
    )
    substrings_by_name = defaultdict(set)
    reconstructed = defaultdict(bytes)
    for row in sorted(phrases(documents(spark, list(texts.items()))).collect()):
        substring = texts[row.doc_id].encode()[row.start : row.start + row.length]
        substrings_by_name[row.name].add(substring)
        reconstructed[row.doc_id, row.level] += substring
    assert all(len(substrings) == 1 for substrings in substrings_by_name.values())
    assert all(
        content == texts[doc_id].encode()
        for (doc_id, _), content in reconstructed.items()
    )
    assert {doc_id for doc_id, _ in reconstructed} == {
        doc_id for doc_id, text in texts.items() if text
    }


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(4, 1000)
    variants = [
        text,
        "new " + text,
        text[: len(text) // 2] + generate_text(5, 500),
        generate_text(6, 1000),
        None,
    ]
    docs = with_fingerprints(documents(spark, list(enumerate(variants))))
    docs = docs.withColumn("base", fingerprint(lit(text)))
    scores = docs.select(
        "doc_id",
        estimate_similarity("fingerprint", "base"),
        estimate_similarity(*["fingerprint"] * 2),
    )
    _, (identical, shifted, half, unrelated, empty), self_similarities = zip(
        *sorted(scores.collect())
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.2 < half < 0.5
        and unrelated < 0.05
        and empty == 0
    )
    assert set(self_similarities) == {1}


def test_fingerprints_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "a")]
    result = with_fingerprints(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.fingerprint == fingerprint_texts(pa.array([row.text or ""]))[0].as_py()
        )
    assert with_fingerprints(documents(spark, [])).collect() == []
