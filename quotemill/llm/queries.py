"""Corpus jobs, each applying one operator to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from quotemill.llm.byte_pairs import BytePairCodec
from quotemill.llm.documents import read_table
from quotemill.llm.exact_dedup import find_duplicate_groups
from quotemill.llm.jaccard_join import jaccard_components
from quotemill.llm.language_id import identify_languages, train_language_model
from quotemill.llm.line_dedup import drop_duplicate_lines
from quotemill.llm.packing import packing_plan
from quotemill.llm.token_files import read_token_files, write_token_files
from quotemill.llm.tokenizing import DocumentEncoder, vocabulary_path
from quotemill.llm.toxicity import score_toxicity, train_toxicity_model
from quotemill.session import resolve_workdir


def _fold_id(n_folds: int) -> Column:
    """Assign each document to a fold for held-out evaluation by hashing its id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and classify every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(_fold_id(5) != 0)
    )
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and flag the one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_duplicate_groups(docs, describe={"text_sha256": sha2("text", 256)})


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing lines within edit distance 1 of an earlier line."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def token_files(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token shards, read them back and summarize each document."""
    encoder = DocumentEncoder(
        spark, vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    output_dir = resolve_workdir(spark, workdir)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, encoder)
    reloaded = read_token_files(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    codec = BytePairCodec(
        spark, vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return codec.round_trip(docs).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
