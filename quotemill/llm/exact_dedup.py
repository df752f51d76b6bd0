"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits every group by the next bytes of its texts. A
group is resolved once it has a single member or its texts are exhausted, and only the unread bytes
of unresolved groups are carried into the next pass. Grouping on raw bytes rules out false matches
from hash collisions.

The digit width grows with each pass: the narrow first digit separates most documents, and a
gigabyte of identical text takes seven passes.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
)

from quotemill.llm.documents import deduplicate_documents, get_document_texts
from quotemill.llm.grouping import with_group_aggregates
from quotemill.llm.scratch import Scratch
from quotemill.session import materialize


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # Single spaces are by far the most common runs and need no replacing, so they aren't matched.
    return regexp_replace(text, r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " ")


def _split_groups(unresolved_df: DataFrame, width: int) -> DataFrame:
    """Split each group by its next ``width`` bytes. A group's ``keep_id`` is its smallest id."""
    digits_df = unresolved_df.drop("group_size").withColumnRenamed("keep_id", "parent")
    digits_df = digits_df.withColumns(
        {
            "digit": substring("unread", 1, width),
            "unread": substr("unread", lit(width + 1)),
        }
    )
    groups_df = with_group_aggregates(
        digits_df,
        ["parent", "digit"],
        ["doc_id"],
        keep_id=(F.min, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    is_unresolved = (col("group_size") > 1) & (length("digit") == width)
    return groups_df.withColumn("unread", when(is_unresolved, col("unread"))).drop(
        "parent", "digit"
    )


def find_duplicate_groups(
    docs: DataFrame,
    describe: Mapping[str, Column] | None = None,
    first_width: int = 128,
    growth: int = 16,
) -> DataFrame:
    """Group the documents whose texts are identical after ``collapse_whitespace``.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size`` and ``kept``, followed by the ``describe`` columns, which are computed from the
    normalized ``text``. The first digit is ``first_width`` bytes wide and the width is multiplied
    by ``growth`` on each pass; neither setting changes the result.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with a
    null id are dropped, rows that share an id are deduplicated (see ``deduplicate_documents``),
    other columns are ignored, and empty input returns no rows.
    """
    if first_width < 1 or growth < 1:
        raise ValueError("first_width and growth must be positive")
    describe = describe or {}
    texts = get_document_texts(docs).withColumn("text", collapse_whitespace("text"))
    unresolved_df = texts.select(
        "doc_id",
        lit(0).alias("keep_id"),
        col("text").cast("binary").alias("unread"),
        *(column.alias(f"note_{name}") for name, column in describe.items()),
    )
    with Scratch(docs.sparkSession) as scratch:
        resolved_dfs = []
        while not resolved_dfs or not unresolved_df.isEmpty():
            width = min(first_width * growth ** len(resolved_dfs), 1 << 30)
            split_df = scratch.table(_split_groups(unresolved_df, width))
            resolved_dfs.append(split_df.where(col("unread").isNull()))
            unresolved_df = split_df.where(col("unread").isNotNull())
        groups_df = reduce(DataFrame.unionByName, resolved_dfs).select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("doc_id") == col("keep_id")).alias("kept"),
            *(col(f"note_{name}").alias(name) for name in describe),
        )
        return materialize(groups_df)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all columns unchanged."""
    keep_ids_df = find_duplicate_groups(docs).where("kept").select("keep_id")
    unique_docs = deduplicate_documents(docs)
    return unique_docs.join(
        keep_ids_df, unique_docs["doc_id"] == keep_ids_df["keep_id"], "left_semi"
    )
