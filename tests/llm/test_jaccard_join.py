import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from quotemill.llm import jaccard_join, queries, queries_sql
from quotemill.llm.components import connected_components
from quotemill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from quotemill.llm.scratch import Scratch
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)


def build_shingle_sets(rows, size):
    shingle_sets = {}
    for doc_id, text in sorted(rows):
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - size + 1, bool(tokens)))
        shingle_sets[doc_id] = frozenset(
            tuple(tokens[start : start + size]) for start in starts
        )
    return shingle_sets


def find_similar_pairs(shingle_sets, threshold):
    for (i, left), (j, right) in combinations(shingle_sets.items(), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            yield i, j, len(left & right) / len(left | right)


def brute_force_clusters(rows, threshold, size):
    shingle_sets = build_shingle_sets(rows, size)
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for i, j, _ in find_similar_pairs(shingle_sets, threshold):
        min_root, max_root = sorted((roots[i], roots[j]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def generate_near_duplicates(rng):
    """Generate edit chains, templated texts, near-threshold prefixes, duplicates and edge cases."""
    texts = 2 * EDGE_CASE_TEXTS + ["A b", "a\tB", "a b c", "É", "é"]
    for _ in range(12):
        words = generate_words(rng, rng.randint(5, 90))
        for _ in range(12):
            texts.append(" ".join(words))
            edit_pos = rng.randrange(len(words) + 1)
            words = (
                words[:edit_pos]
                + generate_words(rng, rng.randint(0, 3))
                + words[edit_pos + 1 :]
            )
    template = generate_words(rng, 40)
    long_doc = generate_words(rng, 104)
    texts += [
        " ".join(template + generate_words(rng, rng.randint(3, 14))) for _ in range(60)
    ]
    texts += [" ".join(long_doc[:size]) for size in (104, 79, 60, 46, 35)]
    return list(zip(rng.sample(range(-100, 400), len(texts)), texts, strict=True))


@pytest.mark.parametrize("threshold, size", [(0.75, 5), (0.9, 2)])
def test_components_match_brute_force(spark, threshold, size):
    rows = generate_near_duplicates(random.Random(size))
    result = jaccard_components(
        documents(spark, rows), threshold, size, block_tokens=100
    )
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(
        rows, threshold, size
    )


def test_matrix_only_path_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MIN_HASHES", 0)
    rows = generate_near_duplicates(random.Random(7))
    result = jaccard_components(documents(spark, rows))
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(rows, 0.75, 5)


def test_links_match_brute_force_with_exact_duplicates_collapsed(spark):
    rows = generate_near_duplicates(random.Random(8))
    pairs = list(find_similar_pairs(build_shingle_sets(rows, 5), 0.75))
    duplicate_ids = {j for _, j, jaccard in pairs if jaccard == 1}
    expected = [
        (i, j, jaccard)
        for i, j, jaccard in pairs
        if i not in duplicate_ids and (jaccard == 1 or j not in duplicate_ids)
    ]
    result = jaccard_links(documents(spark, rows), block_tokens=200)
    assert sorted(map(tuple, result.collect())) == expected


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    rows = [(None, "a b"), (2, "a b"), (2, "a b"), (3, "A  B"), (4, None), (5, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "size", "group"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 4, 5]


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_long_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(10, 210), 200)
    edges = spark.createDataFrame(
        [*pairwise(chain), (1, 1), (3, 2), (2, 3)], "a long, b long"
    )
    with Scratch(spark) as scratch:
        roots = dict(connected_components(edges, scratch).collect())
    assert roots == dict.fromkeys(range(11, 210), 10) | {3: 2}


def test_query_matches_reference_sql(spark, market):
    assert_matches_sql(
        queries.near_duplicates(spark, market), queries_sql.NEAR_DUPLICATES, market
    )
