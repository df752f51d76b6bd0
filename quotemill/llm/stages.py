"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. Handling of nulls, duplicate rows, long texts and empty input follows
the underlying operator. Operator output columns never overwrite document columns.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quotemill.llm.documents import read_table
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.language_id import identify_languages, train_language_model
from quotemill.llm.line_dedup import drop_duplicate_lines, has_content
from quotemill.llm.packing import packing_plan
from quotemill.llm.toxicity import score_toxicity, train_toxicity_model
from quotemill.session import resolve_workdir
from quotemill.sources.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a ``document`` struct."""
    return docs.select(*columns, struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents in other languages."""
    classified = identify_languages(
        _with_document_struct(docs, "text"), train_language_model(docs)
    )
    return classified.where(~col("rejected")).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the ``labels`` table in ``data_dir`` and drop documents classified as toxic."""
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(_with_document_struct(docs, "text"), model)
    return scored.where(col("predicted") == 0).select("document.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents this leaves empty, and recompute ``n_chars``."""
    nested = _with_document_struct(docs, "doc_id", "text")
    nested = nested.withColumn("document", col("document").withField("text", lit("")))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", length)
    deduped = drop_duplicate_lines(nested).where(
        (col("n_lines_removed") == 0) | has_content("text")
    )
    return deduped.select(document.alias("document")).select("document.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.75)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return a packing plan that assigns document chunks to 4,096-token sequences."""
    return packing_plan(docs)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    workdir: str | None = None,
) -> DataFrame:
    """Run the named stages on ``documents`` in order, checkpointing each output to Parquet.

    Pass the ``workdir`` of an interrupted run to resume it and skip its completed stages.
    """
    root = resolve_workdir(spark, workdir)
    docs = read_table(spark, data_dir, "documents")
    checkpoints = Folder(spark, root)
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker = f"{stage_number}-{name}.done"
        if marker not in checkpoints.names():
            attempt_dir = f"{stage_number}-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(f"{root}/{attempt_dir}")
            checkpoints.publish_text(marker, attempt_dir)
        docs = spark.read.parquet(f"{root}/{checkpoints.read_text(marker)}")
    return docs
