import random

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from quotemill.llm import stages
from tests.llm.corpora import index_by_doc_id, with_conflicting_columns, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [(i, text, "one" if i else None, None, len(text or "")) for i, text in texts]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = with_conflicting_columns(docs, "score", "rejected", "document", "piece")
    docs.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.coalesce(1).write.parquet(str(data_dir / "labels.parquet"))
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_words(rng, 200)

    def make_line(num_words=60):
        return " ".join(rng.choices(vocabulary, k=num_words))

    clean = {doc_id: f"{make_line()}\n{make_line()}" for doc_id in range(1, 61)} | {
        61: make_line(6000)
    }
    # The insult is a synthetic placeholder.
    toxic = {doc_id: f"{make_line()} zorbwux" for doc_id in range(100, 120)}
    unique_line = make_line()
    edge_cases = [
        (0, "αβγ δεζ ηθι " * 30),
        (200, None),
        (201, ""),
        (202, clean[1]),
        (203, f"{clean[2].splitlines()[0]}!\n{unique_line}"),
        (204, clean[3].replace("\n", " ")),
        (4, clean[4]),
        (None, make_line()),
    ]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(1, 50), *range(100, 115)]
    ]
    docs = write_corpus(
        spark, tmp_path, [*clean.items(), *toxic.items(), *edge_cases], labels
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    stage_outputs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "work").glob("*-*-*"))
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:4])
    ids_by_stage = [
        {row.doc_id for row in df.collect()} for df in [docs, *stage_outputs]
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{0, 200, 201}, set(toxic), {202, None}, {204}, set()]

    retained_docs = index_by_doc_id(stage_outputs[3])
    assert {i: row.text for i, row in retained_docs.items()} == clean | {
        203: unique_line
    }
    assert all(
        (row.n_chars, row.score) == (len(row.text), "own")
        for row in retained_docs.values()
    )
    assert packed.where((col("doc_id") == 61) & (col("length") == 4096)).count() > 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    write_corpus(spark, tmp_path, [(1, "a")], [])
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.where(assert_true(col("doc_id") + 1 < len(calls), "died").isNull())

    args = (
        spark,
        [("a", first_stage), ("b", second_stage)],
        str(tmp_path),
        str(tmp_path / "work"),
    )
    with pytest.raises(Exception, match="died"):
        stages.run_stages(*args)
    assert stages.run_stages(*args).count() == 1
    assert calls == ["first", "second", "second"]
