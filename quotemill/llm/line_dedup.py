"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is a similarity join on deletion neighborhoods, using only built-in functions. A *variant* is
a line with one edit position per allowed edit. Zero or one characters are deleted at each position,
and the positions are hashed into the variant's key. Two lines are within the maximum edit distance
if and only if they share a variant. All lines with the same variant therefore match each other, so
each is compared only with the earliest, avoiding an all-pairs comparison.

Emitting every variant would take two keys per character of the corpus, so the last edit position
is refined by hierarchical blocking. A *cell* represents all variants whose edit position is in one
window, and its blocking key hashes the text outside that window. Only cells shared by distinct
lines are subdivided: from half lines, to windows of the square root of that length, to individual
variants. Lines that share a variant also share all of its parent cells, so no match is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    least,
    left,
    levenshtein,
    lit,
    log2,
    posexplode,
    reduce,
    regexp_like,
    reverse,
    sequence,
    sha2,
    split,
    sqrt,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from quotemill.llm.documents import (
    deduplicate_documents,
    get_document_texts,
    temp_column_name,
)
from quotemill.llm.grouping import with_group_aggregates
from quotemill.llm.scratch import Scratch
from quotemill.session import materialize


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return regexp_like(text, lit(r"\S"))


def _line_position() -> Column:
    """Build the ``place`` struct, which identifies a line and sorts in corpus order."""
    return struct("doc_id", "line_no").alias("place")


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    return lines.where(has_content("line")).select(_line_position(), "line")


def _apply_deletions(cells: DataFrame) -> DataFrame:
    """Emit rows for zero and one deletions per window, with the remaining ``length``."""
    with_length = cells.withColumn("length", F.length("window"))
    return (
        with_length.withColumn("deleted", explode(array(lit(0), lit(1))))
        .withColumn("length", col("length") - col("deleted"))
        .where(col("length") >= 0)
    )


def _split_cells(cells: DataFrame, width: Column) -> DataFrame:
    """Split each cell's edit positions ``0..length`` into ranges of size ``width``."""
    ranges = cells.withColumn("width", width.cast("int")).withColumn(
        "low", explode(sequence(lit(0), col("length"), col("width")))
    )
    low = col("low")
    length = least(col("width") - 1, col("length") - low)
    window_size = length + col("deleted")
    prefix = left("window", low)
    suffix = substr("window", low + window_size + 1)
    return ranges.withColumns(
        {
            "key": xxhash64("key", "length", low, prefix, suffix),
            "window": substr("window", low + 1, window_size),
            "length": length,
        }
    ).drop("width", "low")


def _half_cells(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build the coarsest cells, enumerating all but the last edit position from left to right."""
    cells = lines.select(
        "place",
        xxhash64("line").alias("spelling"),
        lit(0).alias("key"),
        col("line").alias("window"),
    )
    for _ in range(max_edits - 1):
        edits = _apply_deletions(cells).withColumn(
            "at", explode(sequence(lit(0), col("length")))
        )
        cells = edits.select(
            "place",
            "spelling",
            xxhash64("key", "at", left("window", "at")).alias("key"),
            substr("window", col("at") + col("deleted") + 1).alias("window"),
        )
    return _split_cells(_apply_deletions(cells), col("length") / 2 + 1)


def _shared(cells: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the cells whose key is shared by lines with different text."""
    cells = scratch.table(cells)
    has_distinct_lines = (F.min("spelling") != F.max("spelling")).alias("differs")
    keys = scratch.table(
        cells.groupBy("key").agg(has_distinct_lines).where("differs").select("key")
    )
    return cells.join(keys.hint("shuffle_hash"), "key", "left_semi")


def _find_exact_duplicates(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return exact duplicate lines, with the position of the first occurrence as ``first``."""
    digests = scratch.table(
        lines.select("place", unhex(sha2("line", 256)).alias("digest"))
    )
    counts = digests.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicate_digests = scratch.table(counts.where(col("n") > 1))
    duplicates = digests.join(duplicate_digests, "digest").where(
        col("first") < col("place")
    )
    return scratch.table(duplicates.select("place", "first", lit(0).alias("distance")))


def _lines_at(positions: DataFrame, texts: DataFrame) -> DataFrame:
    line_numbers = positions.groupBy("place.doc_id").agg(
        collect_list("place.line_no").alias("numbers")
    )
    doc_lines = texts.join(line_numbers.hint("shuffle_hash"), "doc_id").withColumn(
        "lines", _split_lines("text")
    )
    return doc_lines.withColumn("line_no", explode("numbers")).select(
        _line_position(), get("lines", "line_no").alias("line")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Find the length of the longest common prefix by binary search."""
    min_length = least(F.length(left_col), F.length(right_col))
    strides = transform(
        sequence(floor(log2(min_length + 1)), lit(0)),
        lambda bit: F.pow(2, bit).cast("int"),
    )

    def extend_prefix(prefix_length: Column, stride: Column) -> Column:
        size = prefix_length + stride
        is_match = (size <= min_length) & (
            left(left_col, size) == left(right_col, size)
        )
        return when(is_match, size).otherwise(prefix_length)

    return reduce(strides, lit(0), extend_prefix)


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the (``place``, ``first``) pairs within ``max_edits``, with their ``distance``."""
    joined = pairs.join(lines.toDF("place", "one"), "place")
    joined = joined.join(lines.toDF("first", "other"), "first")
    # Strip common prefixes and suffixes: the distance is unchanged, and levenshtein is quadratic.
    for _ in ("front", "back"):
        joined = joined.withColumn(
            "differs_at", _common_prefix_length("one", "other") + 1
        ).withColumns(
            {
                side: reverse(substr(side, col("differs_at")))
                for side in ("one", "other")
            }
        )
    distance = levenshtein("one", "other", max_edits).alias("distance")
    return materialize(joined.select("place", "first", distance)).where(
        col("distance") >= 0
    )


def _find_near_duplicates(
    texts: DataFrame, exact_duplicates: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Return near duplicates, excluding exact ones, with their earliest match as ``first``."""
    half_cells = _half_cells(_explode_lines(texts), max_edits).select(
        "place", "spelling", "key"
    )
    positions = (
        _shared(half_cells, scratch)
        .select("place")
        .distinct()
        .join(exact_duplicates, "place", "left_anti")
    )
    candidates = scratch.table(_lines_at(scratch.table(positions), texts))

    cells = _split_cells(
        _half_cells(candidates, max_edits), ceil(sqrt(col("length") + 1))
    )
    variants = scratch.table(
        _split_cells(_shared(cells, scratch), lit(1)).select("place", "key")
    )
    with_first = with_group_aggregates(
        variants, ["key"], ["place"], first=(F.min, "place")
    )
    pairs = (
        with_first.where(col("first") < col("place"))
        .select("place", "first")
        .distinct()
    )
    earliest = F.min(struct("first", "distance")).alias("match")
    matches = _verify_pairs(pairs, candidates, max_edits).groupBy("place").agg(earliest)
    return matches.select("place", "match.*")


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Find the lines within Levenshtein distance ``max_edits`` of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then zero-based ``line_no``. Returns
    those two columns, the matched line's ``first_doc_id`` and ``first_line_no``, and ``distance``.
    The match is the first identical line if there is one, otherwise the first within ``max_edits``;
    it may itself be a duplicate. Each edit beyond one multiplies the cost by about the line length.

    Blank lines and null texts are never duplicates, and lines are never truncated. Rows with a null
    id are dropped, the rest are deduplicated by id (see ``deduplicate_documents``), and other
    columns are ignored. Empty input gives empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = get_document_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        duplicates = _find_exact_duplicates(_explode_lines(texts), scratch)
        if max_edits:
            duplicates = duplicates.unionByName(
                _find_near_duplicates(texts, duplicates, max_edits, scratch)
            )
        match_cols = (
            col("first")[name].alias(f"first_{name}") for name in ("doc_id", "line_no")
        )
        return materialize(duplicates.select("place.*", *match_cols, "distance"))


def drop_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` and count them in ``n_lines_removed``.

    Every document keeps its row and its other columns. Texts with no duplicate lines, including
    nulls, are unchanged. A text becomes an empty string if all of its lines are removed.
    """
    unique_docs = deduplicate_documents(docs)
    temp_col = temp_column_name(unique_docs)
    duplicates = (
        find_duplicate_lines(docs, max_edits)
        .groupBy(col("doc_id").alias(f"{temp_col}id"))
        .agg(collect_list("line_no").alias(temp_col))
    )
    drop_indices = col(temp_col)
    lines = col(f"{temp_col}lines")
    keep_indices = array_except(sequence(lit(0), F.size(lines) - 1), drop_indices)
    deduped_text = array_join(transform(keep_indices, lambda i: get(lines, i)), "\n")
    return (
        unique_docs.join(
            duplicates.hint("shuffle_hash"),
            col("doc_id") == col(f"{temp_col}id"),
            "left",
        )
        .withColumn(
            f"{temp_col}lines", when(drop_indices.isNotNull(), _split_lines("text"))
        )
        .withColumns(
            {
                "text": when(drop_indices.isNull(), col("text")).otherwise(
                    deduped_text
                ),
                "n_lines_removed": coalesce(array_size(drop_indices), lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop(temp_col, f"{temp_col}id", f"{temp_col}lines")
    )
