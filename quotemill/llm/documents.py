"""Shared conventions and helpers for document DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, for operators that use it as a unique key.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept.
    If there are no duplicates, only the IDs are shuffled.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return valid_docs
    row = struct("*")
    max_row = max_by(row, struct(text_or_empty(), row.cast("string")))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply ``deduplicate_documents``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return deduplicate_documents(docs.select(doc_id, text_or_empty().alias("text")))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_fields(df: DataFrame, struct_col: Column, names: Sequence[str]) -> DataFrame:
    """Add the named struct fields as columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name(df)
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)
