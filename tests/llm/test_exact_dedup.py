import random
import re

import pytest

from quotemill.llm import queries, queries_sql
from quotemill.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def brute_force_dedup(rows):
    normalized = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text or "") for doc_id, text in rows
    }
    groups = {
        i: [j for j in normalized if normalized[j] == text]
        for i, text in normalized.items()
    }
    return sorted(
        (i, min(group), len(group), i == min(group)) for i, group in groups.items()
    )


def test_groups_match_brute_force_across_digit_boundaries(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \t\x0b", k=rng.randint(0, 7))) for _ in range(300)]
    texts += ["x" * length for length in (3, 4, 4, 5, 131, 132, 132, 133)]
    texts += 2 * EDGE_CASE_TEXTS + ["y" * 100_000 + suffix for suffix in "aab"]
    rows = [(50 - i, text) for i, text in enumerate(texts)]
    groups = find_duplicate_groups(documents(spark, rows), first_width=4, growth=32)
    assert sorted(map(tuple, groups.collect())) == brute_force_dedup(rows)


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    rows = [(None, "a b"), (2, "a  b"), (2, "a  b"), (3, "a\nb"), (4, "a b"), (4, "c")]
    docs = with_conflicting_columns(
        documents(spark, rows), "keep_id", "kept", "digit", "_salt"
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:3] for row in deduplicated.collect()) == [
        (2, "a  b", "own"),
        (4, "c", "own"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, size):
    data_dir = str(data_root / size)
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries_sql.EXACT_COPIES, data_dir
    )
