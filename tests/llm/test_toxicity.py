import random
import re
import zlib
from collections import Counter
from itertools import combinations, product
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quotemill.llm import factorization, queries
from quotemill.llm.documents import read_table
from quotemill.llm.toxicity import (
    TrainingConfig,
    hashed_terms,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    with_conflicting_columns,
    generate_words,
)

# Synthetic insults and groups. Each insult is toxic only with its own group, which a linear model cannot express.
INSULTS = ["grubnik", "slorpy"]
GROUPS = ["zentians", "quorbs"]
FILLER_WORDS = generate_words(random.Random(0), 300)


def generate_examples(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        insult, group = rng.choice(list(product(range(3), repeat=2)))
        words = (
            rng.choices(FILLER_WORDS, k=30)
            + INSULTS[insult : insult + 1]
            + GROUPS[group : group + 1]
        )
        yield " ".join(rng.sample(words, len(words))), int(insult == group != 2)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def train(spark, **config_overrides):
    texts, labels = zip(*generate_examples(1200, 1), strict=True)
    docs = documents(
        spark, [*enumerate(texts), (None, "no id"), (-1, None), (0, texts[0])]
    )
    labels_df = make_labels_df(
        spark, [*enumerate(labels), (None, 1), (-1, 0), (5, None), (0, labels[0])]
    )
    return train_toxicity_model(
        with_conflicting_columns(docs, "toxic"),
        labels_df,
        TrainingConfig(**config_overrides),
    )


def compute_accuracy(model):
    texts, labels = zip(*generate_examples(500, 2), strict=True)
    return np.mean((model.score(pa.array(texts)).to_numpy() >= 0.5) == labels)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, shard_rows=500)


def test_logit_sums_linear_weights_and_pairwise_interactions():
    parameters = np.random.default_rng(0).normal(size=(6, 4))
    interactions = sum(
        parameters[i, 1:] @ parameters[j, 1:] for i, j in combinations([0, 2, 3], 2)
    )
    logits = parameters[-1, 0] + np.array(
        [0, parameters[[0, 2, 3], 0].sum() + interactions]
    )
    scores = factorization.predict(parameters, np.array([0, 2, 3]), np.array([0, 0, 3]))
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))


def plain_terms(text):
    words = re.findall(r"[^\W_]+", pc.utf8_lower(text).as_py())
    prefixes = [
        word[:size] + "-" for word in words for size in range(3, min(len(word), 8) + 1)
    ]
    min_counts = 1, 2, max(2, len(words) / 256)
    counts = Counter(words + prefixes).items()
    return {
        (term, level)
        for term, count in counts
        for level in range(3)
        if count >= min_counts[level]
    }


def test_hashed_term_counts_and_overlap_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "Ägypter ägyptisch",
        "ägyptens 𐐀𐐀𐐀𐐁",
        "𐐨𐐨𐐨 中文字",
        "word word" + " x" * 511,
    ]
    terms, offsets = hashed_terms(pa.array(texts))
    hashed = [set(doc_terms) for doc_terms in np.split(terms, offsets[1:-1])]
    reference = list(map(plain_terms, texts))
    assert np.diff(offsets).tolist() == list(map(len, reference))
    for i, j in combinations(range(len(texts)), 2):
        assert len(hashed[i] & hashed[j]) == len(reference[i] & reference[j])


def test_distinguishes_unseen_inflection_from_benign_word_with_shared_prefix(spark):
    rng = random.Random(4)
    # Two synthetic word stems that share their first four letters.
    stems = ["жубрал", "жубрик"]

    def make_text(label):
        return " ".join(
            [*rng.choices(FILLER_WORDS, k=30), stems[label] + generate_words(rng, 1)[0]]
        )

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    docs = documents(spark, [(doc_id, make_text(label)) for doc_id, label in labels])
    model = train_toxicity_model(docs, make_labels_df(spark, labels))
    test_labels = [0, 1] * 20
    assert (
        model.score(pa.array(map(make_text, test_labels))).to_numpy() >= 0.5
    ).tolist() == test_labels


def test_learns_interactions_that_linear_model_misses(spark, model):
    assert compute_accuracy(model) > 0.99
    assert compute_accuracy(train(spark, factors=0)) < 0.9


def train_model(spark, rows, **config_overrides):
    texts, labels = zip(*rows, strict=True)
    docs = documents(spark, [*enumerate(texts)])
    labels_df = make_labels_df(spark, [*enumerate(labels)])
    return train_toxicity_model(docs, labels_df, TrainingConfig(**config_overrides))


@pytest.mark.parametrize(
    "toxic_and_clean",
    [
        # 10% of texts are toxic whether or not the group is mentioned.
        {(0, 0): (225, 2025), (1, 0): (15, 135), (0, 1): (0, 540), (1, 1): (60, 0)},
        # For each word, 50% of texts are toxic whether or not it is present.
        {(0, 0): (0, 300), (1, 0): (300, 0), (0, 1): (300, 0), (1, 1): (0, 300)},
    ],
    ids=["neutral group", "both neutral"],
)
def test_learns_interaction_when_group_has_no_marginal_effect(spark, toxic_and_clean):
    rng = random.Random(5)

    def make_text(num_insults, num_groups):
        return " ".join(
            rng.choices(FILLER_WORDS, k=30)
            + INSULTS[:num_insults]
            + GROUPS[:num_groups]
        )

    labels = {
        case: [1] * n_toxic + [0] * n_clean
        for case, (n_toxic, n_clean) in toxic_and_clean.items()
    }
    model = train_model(
        spark, [(make_text(*case), label) for case in labels for label in labels[case]]
    )
    for case, (n_toxic, n_clean) in toxic_and_clean.items():
        scores = model.score(
            pa.array([make_text(*case) for _ in range(100)])
        ).to_numpy()
        assert np.mean((scores >= 0.5) == (n_toxic > n_clean)) > 0.95


def test_scores_every_edge_case_row(spark, model):
    long_text = " ".join(random.Random(3).choices(FILLER_WORDS, k=100_000))
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, long_text),
        (3, f"«Grubnik!» {long_text} ZENTIANS…"),
    ]
    result = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    )
    scored = result.collect()
    assert [row.doc_id for row in scored if row.predicted] == [3]
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = documents(spark, [(1, "some text")])
    model = train_toxicity_model(docs, make_labels_df(spark, labels))
    assert score_toxicity(docs, model).first().predicted == 0


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = index_by_doc_id(queries.toxicity(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in result.items()
    )
    labels = read_table(spark, data_dir, "labels").collect()
    held_out = [
        (row.toxic, result[row.doc_id]) for row in labels if result[row.doc_id].held_out
    ]
    assert mean(row.predicted for toxic, row in held_out if toxic) > 0.8
    assert mean(row.predicted for toxic, row in held_out if not toxic) < 0.01


def test_learns_rare_insult_among_many_stronger_features(spark):
    rng = random.Random(6)
    # A long synthetic toxic document that shares no terms with the other texts.
    long_toxic_text = " ".join(generate_words(rng, 25_000, "абвгдежзиклмнопрстуф"))
    assert len(hashed_terms(pa.array([long_toxic_text]))[0]) > 1 << 16

    def make_text(label):
        return " ".join(rng.choices(FILLER_WORDS, k=30) + INSULTS[:label])

    rows = [(long_toxic_text, 1)] * 8 + [
        (make_text(label), label) for label in [1] * 6 + [0] * 200
    ]
    model = train_model(spark, rows, steps=20)
    test_labels = [0, 1] * 20
    assert (
        model.score(pa.array(map(make_text, test_labels))).to_numpy() >= 0.5
    ).tolist() == test_labels
