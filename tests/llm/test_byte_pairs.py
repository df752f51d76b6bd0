from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when

from quotemill.llm import queries
from quotemill.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, MergeTree, read_ranks
from quotemill.llm.documents import read_table
from quotemill.llm.tokenizing import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import EDGE_CASE_TEXT

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CYRILLIC_TEXT = st.text(st.characters(codec="cp1251"))


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(RANK_FILE))


@pytest.fixture(scope="module")
def tree(ranks):
    return MergeTree(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


@settings(deadline=None, max_examples=300)
@given(text=EDGE_CASE_TEXT | st.text("abeinrst", max_size=300) | CYRILLIC_TEXT)
def test_token_ids_match_tiktoken(tree, expected, text):
    token_ids = tree.encode(pa.array([text]))
    assert token_ids.to_pylist() == [expected(text)]
    assert tree.decode(token_ids).to_pylist() == [text.encode()]


@settings(deadline=None, max_examples=200)
@given(
    merges=st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=30),
    text=st.text("abc", min_size=1, max_size=60),
)
def test_boundary_merges_match_tiktoken_for_arbitrary_ranks(merges, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    token_ids = MergeTree(ranks, ".+").encode(pa.array([text]))
    assert token_ids.to_pylist() == [make_reference_encoder(ranks, ".+")(text)]


def test_join_is_associative(tree):
    a, b, c = (tree.merge(part) for part in (b"interna", b"tionali", b"zation"))
    word_tokens = tree.merge(b"internationalization")
    assert tree.join(tree.join(a, b), c) == tree.join(a, tree.join(b, c)) == word_tokens
    assert tree.join((), a) == tree.join(a, ()) == a


@pytest.mark.parametrize("unit, count", [("a", 50_001), ("ab", 9_999), ("é1 ", 60_000)])
def test_round_trips_long_texts(tree, expected, unit, count):
    text = " " + unit * count
    assert tree.round_trip(pa.array([text])).to_pylist() == [
        {"token_ids": expected(text), "decoded": text.encode()}
    ]


def test_round_trips_edge_case_rows(spark, expected):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    codec = BytePairCodec(spark, vocabulary_path(RANK_FILE))
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result = codec.decode(codec.encode(docs)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.token_ids, row.decoded) == (
            expected(row.text or ""),
            (row.text or "").encode(),
        )
    assert codec.round_trip(documents(spark, [])).collect() == []


def test_decode_skips_null_and_unknown_token_ids(spark, ranks):
    token_ids = array(*map(lit, [ranks[b"a"], None, -1, 10**6, ranks[b"b"]]))
    df = spark.range(2).select(when(col("id") == 0, token_ids).alias("token_ids"))
    decoded = BytePairCodec(spark, vocabulary_path(RANK_FILE)).decode(df)
    assert [row.decoded for row in decoded.collect()] == [b"ab", b""]


def test_query_returns_token_counts_and_digests(spark, market, expected):
    result = index_by_doc_id(queries.byte_pair_round_trip(spark, market))
    for doc in read_table(spark, market, "documents").collect():
        token_ids = expected(doc.text)
        serialized_ids = ",".join(map(str, token_ids))
        digests = (
            sha256(text.encode()).hexdigest() for text in (serialized_ids, doc.text)
        )
        assert tuple(result[doc.doc_id]) == (doc.doc_id, len(token_ids), *digests)
