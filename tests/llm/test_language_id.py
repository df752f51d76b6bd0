import random
import zlib
from statistics import mean

import pytest

from quotemill.llm import queries
from quotemill.llm.documents import read_table
from quotemill.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    with_conflicting_columns,
    generate_words,
)

# Synthetic languages. The second uses two scripts, Latin and Cyrillic.
ALPHABETS = [("one", "aeitnrs"), ("two", "oukmplz"), ("two", "оукмплз")]


def generate_text(alphabet, seed, num_words=40):
    return " ".join(generate_words(random.Random(seed), num_words, alphabet))


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, generate_text(alphabet, seed, 5 + seed), lang)
        for lang, alphabet in ALPHABETS
        for seed in range(80)
    ]
    rows += [(None, None, "one"), (1, "123", "digits"), (2, "unlabelled", None)]
    return make_labelled_df(spark, rows)


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, sample_per_language=120)


def test_identifies_known_languages_and_rejects_unknown_languages(spark, model):
    texts = [generate_text(alphabet, 999) for _, alphabet in ALPHABETS]
    texts += [texts[0].upper(), generate_text("aeitnrs", 1, 50_000)]
    texts += [generate_text("αβγδεζ", 1), generate_text("abcdfghjqvwxy", 1)]
    result = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.lang_pred for row in result[:5]] == ["one", "two", "two", "one", "one"]
    assert [row.rejected for row in result] == [False] * 5 + [True] * 2
    assert set(model.languages) == {"one", "two"} >= {row.lang_pred for row in result}


def test_multiple_centroids_fit_two_scripts_better_than_single_centroid(
    spark, examples, model
):
    docs = documents(
        spark, [(1, generate_text(alphabet, 5, 3000)) for _, alphabet in ALPHABETS[1:]]
    )
    single_centroid_model = train_language_model(examples, centroids_per_language=1)
    multi_result, single_result = (
        identify_languages(docs, fitted).toPandas()
        for fitted in (model, single_centroid_model)
    )
    assert multi_result.score.min() > single_result.score.max() + 0.1


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3 🙂"), (3, "a")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "rejected", "band")
    result = identify_languages(docs, model).collect()
    non_alphabetic = [
        (row.lang_pred, row.score, row.rejected) for row in result if row.doc_id != 3
    ]
    assert non_alphabetic == [("und", 0, True)] * 4
    assert [(row.lang_pred, row.band) for row in result if row.doc_id == 3] == [
        ("one", "own")
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = train_language_model(make_labelled_df(spark, []))
    result = sorted(
        identify_languages(documents(spark, [(1, "word"), (2, "1")]), model).collect()
    )
    assert [(row.lang_pred, row.rejected) for row in result] == [
        ("und", False),
        ("und", True),
    ]


def test_identifies_languages_of_held_out_documents(spark, market):
    result = index_by_doc_id(queries.languages(spark, market))
    docs = read_table(spark, market, "documents").collect()
    held_out = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 4 == 2]
    assert {doc.doc_id for doc in held_out} == {
        doc_id for doc_id, row in result.items() if row.held_out
    }
    assert mean(result[doc.doc_id].lang_pred == doc.lang for doc in held_out) > 0.97
    assert mean(row.rejected for row in result.values()) < 0.02
