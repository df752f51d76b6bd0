"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups, and the matrix records each group's token union. A
document's overlap with a union is an upper bound on its overlap with any member, so it is compared
only with the groups whose bound meets the threshold (Li, Yu and Koudas, 2021).

Candidates are pruned from coarse to fine, so that each stage runs on far fewer documents:

1. Prune against the union of all other documents. This eliminates most of a corpus.
2. Group the rest. Identical sets are deduplicated, and sets that share a MinHash value are compared
   with one leader among them. Groups grow only along links found that way, so each group is
   connected and needs no further internal comparisons, however large it is.
3. Prune against the union of all other groups.
4. Prune against the union of each group that shares one of the rarest tokens. A large group is
   stored in blocks of bounded size, each with its own union.

Grouping only affects performance. Every link between two groups is found in step 4.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from quotemill.llm.batches import batch_function, from_lists, mix64, row_sums, to_lists
from quotemill.llm.components import connected_components, with_roots
from quotemill.llm.documents import deduplicate_documents, get_document_texts
from quotemill.llm.grouping import (
    blocked_join,
    estimate_partitions,
    shuffle_partitions,
    with_group_aggregates,
)
from quotemill.llm.scratch import Scratch
from quotemill.llm.shingles import count_exclusive_tokens, shingle_sets
from quotemill.session import materialize

_MIN_HASHES = 4
_BUCKET_TEXT_BYTES = 12 << 20
_SLICE_TEXT_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 19


def _compute_set_signatures(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's token set, along with its 128-bit digest and MinHash values."""
    tokens, bounds = shingle_sets(texts, shingle_words)
    is_nonempty = np.diff(bounds) > 0
    hashes = tokens.view(np.uint64)
    min_hashes = np.zeros((len(texts), _MIN_HASHES), np.int64)
    for i in range(_MIN_HASHES):
        hashes = mix64(hashes)
        min_hashes[is_nonempty, i] = np.minimum.reduceat(
            hashes.view(np.int64), bounds[:-1][is_nonempty]
        )
    fields = {
        "tokens": to_lists(tokens, bounds),
        "digest_high": row_sums(tokens, bounds),
        "digest_low": row_sums(hashes.view(np.int64), bounds),
        "min_hashes": to_lists(
            min_hashes.ravel(), np.arange(len(texts) + 1) * _MIN_HASHES
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _intersection_size(left: Column | str, right: Column | str) -> Column:
    return array_size(array_intersect(left, right)).cast("long")


def _token_set() -> Column:
    """Build a struct of ``doc_id``, the full set ``size`` and the potentially shared ``tokens``."""
    return struct("doc_id", "size", "tokens")


@dataclass(frozen=True)
class _JaccardJoin:
    threshold: Fraction
    shingle_words: int
    block_tokens: int
    buckets: int
    scratch: Scratch

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _linked(self, left: Column, right: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = _intersection_size(left["tokens"], right["tokens"])
        return (
            overlap * (numerator + denominator)
            >= (left["size"] + right["size"]) * numerator
        )

    def _may_link(self) -> Column:
        size = col("size")
        return coalesce(self._reaches(size - col("private"), size), lit(True))

    def bound_by_corpus(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the set sizes of documents that cannot match, and the token sets of the rest."""
        to_sets = partial(shingle_sets, size=self.shingle_words)
        keyed_df = texts.select("doc_id", "doc_id", "text")
        counts_df = self.scratch.table(
            count_exclusive_tokens(keyed_df, to_sets, _SLICE_TEXT_BYTES, self.buckets)
        )
        signature_udf = batch_function(
            partial(_compute_set_signatures, shingle_words=self.shingle_words),
            "tokens array<long>, digest_high long, digest_low long, min_hashes array<long>",
        )
        candidates_df = texts.join(
            counts_df.hint("shuffle_hash"), "doc_id", "left"
        ).where(self._may_link())
        exclusive_ratio = coalesce(col("private") / col("size"), lit(0.0)).alias(
            "oddness"
        )
        sets_df = candidates_df.select(
            "doc_id", exclusive_ratio, signature_udf("text").alias("set")
        ).select(
            "doc_id",
            "oddness",
            "set.*",
            array_size("set.tokens").cast("long").alias("size"),
        )
        return counts_df.where(~self._may_link()), self.scratch.table(sets_df)

    def merge_equal_sets(self, sets_df: DataFrame) -> DataFrame:
        """Add ``twin``, the smallest id with an identical set, and drop the tokens and digest."""
        digest_cols = ["digest_high", "digest_low"]
        canonical_ids_df = with_group_aggregates(
            sets_df.drop("tokens"), digest_cols, ["doc_id"], twin=(F.min, "doc_id")
        )
        return self.scratch.table(canonical_ids_df.drop(*digest_cols))

    def partition(self, sets_df: DataFrame, distinct: DataFrame) -> DataFrame:
        """Assign each distinct set to a ``group``, identified by its smallest document id."""
        hashes_df = distinct.select(
            "doc_id", "oddness", explode("min_hashes").alias("hash")
        )
        # Among near duplicates, the least edited one is the most likely to match all the others.
        rank = struct("oddness", xxhash64("hash", "doc_id").alias("draw"), "doc_id")
        leaders_df = with_group_aggregates(
            hashes_df, ["hash"], ["doc_id"], best=(F.min, rank)
        )
        pairs = leaders_df.select("doc_id", col("best.doc_id").alias("leader"))
        pairs = self.scratch.table(
            pairs.where(col("doc_id") != col("leader")).distinct()
        )

        lookup_df = sets_df.select("doc_id", _token_set())
        joined_df = pairs.join(lookup_df.toDF("doc_id", "one"), "doc_id")
        joined_df = joined_df.join(lookup_df.toDF("leader", "other"), "leader")
        links_df = joined_df.where(self._linked(col("one"), col("other"))).select(
            "doc_id", "leader"
        )

        members_df = distinct.select("doc_id", col("doc_id").alias("group"))
        members_df = with_roots(
            members_df, "group", connected_components(links_df, self.scratch)
        )
        return self.scratch.table(
            members_df.join(sets_df.select("doc_id", "size", "tokens"), "doc_id")
        )

    def bound_by_other_groups(self, grouped_df: DataFrame) -> DataFrame:
        """Return the sets that may match outside their group, keeping only cross-group tokens.

        Tokens are sorted by the number of groups that contain them, rarest first.
        """
        keyed_df = grouped_df.select("doc_id", "group", "tokens")
        counts_df = count_exclusive_tokens(
            keyed_df, from_lists, _SLICE_TOKENS, self.buckets
        )
        candidates_df = self.scratch.table(
            grouped_df.join(counts_df.where(~self._may_link()), "doc_id", "anti")
        )

        postings_df = candidates_df.select(
            "doc_id", "group", "size", explode("tokens").alias("token")
        )
        matrix_df = postings_df.select("token", "group").distinct()
        token_counts_df = self.scratch.table(
            matrix_df.groupBy("token").count().where(col("count") > 1)
        )
        sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
        shared_by_doc = postings_df.join(token_counts_df, "token").groupBy(
            "doc_id", "group", "size"
        )
        queries_df = shared_by_doc.agg(
            sorted_tokens.alias("tokens"), count("*").alias("shared")
        )
        return self.scratch.table(
            queries_df.where(self._reaches(col("shared"), col("size")))
        )

    def neighboring_groups(self, queries_df: DataFrame) -> DataFrame:
        """Find candidate group pairs (``one``, ``other``) by prefix and positional filtering.

        The overlap of two sets is at most the number of tokens either has from their first common
        token onward. Each token therefore has a ``reach``: the maximum size of a matching set for
        which it could be the first common token. Very frequent tokens sort last, fall outside the
        prefix, and are never probed.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        size = col("size")
        remaining = col("shared") - col("rank")
        max_match_size = floor(remaining * (numerator + denominator) / numerator) - size
        prefix = F.slice(
            "tokens",
            1,
            (col("shared") - size * numerator / denominator + 1).cast("int"),
        )
        ranked_df = queries_df.select("*", posexplode(prefix).alias("rank", "token"))
        size_bounds = struct(
            "group", F.min(size).alias("smallest"), F.max(max_match_size).alias("reach")
        )
        index_df = self.scratch.table(
            ranked_df.groupBy("token", "group").agg(size_bounds.alias("one"))
        )

        left, right = col("one"), col("other")
        # The left side is the smaller set of a pair, so its ``reach`` must be at least its own size.
        left_df = index_df.select("token", "one").where(
            left["smallest"] <= left["reach"]
        )
        right_df = index_df.select("token", left.alias("other"))
        joined_df = blocked_join(left_df, right_df, "token", self.scratch).where(
            (left["group"] != right["group"])
            & (left["smallest"] <= right["reach"])
            & (right["smallest"] <= left["reach"])
        )
        pairs = joined_df.select(
            left["group"].alias("one"), right["group"].alias("other")
        )
        ordered_pair = least("one", "other").alias("one"), greatest(
            "one", "other"
        ).alias("other")
        return self.scratch.table(pairs.select(*ordered_pair).distinct())

    def qualifying_blocks(self, queries_df: DataFrame, pairs: DataFrame) -> DataFrame:
        """Join each ``query`` from group ``home`` to the ``members`` of every candidate ``block``.

        For each pair of groups in ``pairs``, the members of the smaller group probe the larger.
        """
        volumes_df = self.scratch.table(
            queries_df.groupBy("group").agg(F.sum("shared").alias("volume"))
        )
        n_blocks = ceil(col("volume") / self.block_tokens)
        block = struct("group", "number").alias("block")

        blocks_df = (
            queries_df.join(volumes_df, "group")
            .withColumn("number", pmod(xxhash64("doc_id"), n_blocks))
            .groupBy(block)
            .agg(
                collect_list(_token_set()).alias("members"),
                F.min("size").alias("smallest"),
            )
            .withColumn("union", array_distinct(flatten("members.tokens")))
        )

        lookup_df = volumes_df.select("group", struct("volume", "group"))
        pair_volumes_df = pairs.join(lookup_df.toDF("one", "a"), "one").join(
            lookup_df.toDF("other", "b"), "other"
        )
        targets_df = pair_volumes_df.select(
            least("a", "b")["group"], greatest("a", "b")
        ).toDF("home", "to")
        targets_df = targets_df.select("home", "to.*").withColumn(
            "number", explode(sequence(lit(0), n_blocks - 1))
        )
        probes_df = queries_df.select(
            col("group").alias("home"), _token_set().alias("query")
        ).join(self.scratch.table(targets_df.select("home", block)), "home")

        size = col("query.size")

        def may_meet_threshold(max_overlap: Column) -> Column:
            return self._reaches(
                max_overlap, size + greatest("smallest", max_overlap) - max_overlap
            )

        joined_df = blocked_join(probes_df, blocks_df, "block", self.scratch)
        return joined_df.where(
            exists(
                array(_intersection_size("union", "query.tokens")), may_meet_threshold
            )
        )

    def _grouped(self, sets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        nonempty_df = sets_df.where(col("size") > 0)
        canonical_ids_df = self.merge_equal_sets(nonempty_df)
        return canonical_ids_df, self.partition(
            nonempty_df, canonical_ids_df.where(col("doc_id") == col("twin"))
        )

    def components(self, texts: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, set ``size`` and the smallest id in its component."""
        singletons_df, sets_df = self.bound_by_corpus(texts)
        canonical_ids_df, grouped_df = self._grouped(sets_df)
        queries_df = self.bound_by_other_groups(grouped_df)
        candidates_df = self.qualifying_blocks(
            queries_df, self.neighboring_groups(queries_df)
        )
        has_link = exists("members", lambda member: self._linked(col("query"), member))
        links_df = candidates_df.where(has_link).select("home", "block.group")

        group_ids_df = grouped_df.select(col("doc_id").alias("twin"), "group")
        roots_df = with_roots(
            group_ids_df, "group", connected_components(links_df, self.scratch)
        )
        singleton_cols = "doc_id", "size", "doc_id"
        return (
            canonical_ids_df.join(roots_df, "twin")
            .select("doc_id", "size", "group")
            .union(singletons_df.select(*singleton_cols))
            .union(sets_df.where(col("size") == 0).select(*singleton_cols))
        )

    def links(self, texts: DataFrame) -> DataFrame:
        """Return both ids and the similarity of each link, including links within a group."""
        canonical_ids_df, grouped_df = self._grouped(self.bound_by_corpus(texts)[1])
        candidates_df = self.bound_by_other_groups(
            grouped_df.withColumn("group", col("doc_id"))
        )
        group_ids_df = grouped_df.select("doc_id", "group")
        queries_df = self.scratch.table(
            candidates_df.drop("group").join(group_ids_df, "doc_id")
        )
        pairs = self.neighboring_groups(queries_df).union(
            queries_df.select("group", "group").distinct()
        )

        query, member = col("query"), col("member")
        is_unique_pair = (col("home") != col("block.group")) | (
            query["doc_id"] < member["doc_id"]
        )
        overlap = _intersection_size(query["tokens"], member["tokens"])
        links_df = (
            self.qualifying_blocks(queries_df, pairs)
            .withColumn("member", explode("members"))
            .where(is_unique_pair & self._linked(query, member))
            .select(
                least(query["doc_id"], member["doc_id"]),
                greatest(query["doc_id"], member["doc_id"]),
                overlap / (query["size"] + member["size"] - overlap),
            )
        )
        duplicates_df = canonical_ids_df.where(col("doc_id") != col("twin"))
        return links_df.union(duplicates_df.select("twin", "doc_id", lit(1.0)))


@contextmanager
def _open_jaccard_join(
    texts: DataFrame, threshold: float, shingle_words: int, block_tokens: int
) -> Iterator[_JaccardJoin]:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    n_buckets = estimate_partitions(texts, octet_length("text"), _BUCKET_TEXT_BYTES)
    n_buckets = max(n_buckets, shuffle_partitions(texts))
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    with Scratch(texts.sparkSession) as scratch:
        yield _JaccardJoin(
            rational_threshold, shingle_words, block_tokens, n_buckets, scratch
        )


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_tokens: int = 1 << 15,
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingle sets.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest
    id in its component, or its own id if it has no links). Shingles come from ``shingle_sets`` and
    are compared by 64-bit hash. Two documents are linked if their similarity is at least
    ``threshold``. ``block_tokens`` sets the block size for large groups and doesn't change the
    result.

    Text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Rows with a null id are dropped, rows that share an id are deduplicated (see
    ``deduplicate_documents``), other columns are ignored, and empty input returns no rows.
    """
    texts = get_document_texts(docs)
    with _open_jaccard_join(texts, threshold, shingle_words, block_tokens) as join:
        return materialize(
            join.components(texts).toDF("doc_id", "n_shingles", "component_id")
        )


def jaccard_links(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_tokens: int = 1 << 15,
) -> DataFrame:
    """Return the similarity links that define the components of ``jaccard_components``.

    Each row has ``doc_id``, a greater ``other_id``, and ``jaccard``. Documents with identical sets
    link to the one with the smallest id, which represents them in all other links. Unlike the
    components, the number of links grows quadratically with the size of a near-duplicate cluster.
    """
    texts = get_document_texts(docs)
    with _open_jaccard_join(texts, threshold, shingle_words, block_tokens) as join:
        return materialize(join.links(texts).toDF("doc_id", "other_id", "jaccard"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Keep the smallest-id document of each ``jaccard_components`` cluster, with all columns."""
    components_df = jaccard_components(docs, threshold)
    keep_ids_df = components_df.where(col("doc_id") == col("component_id")).select(
        "component_id"
    )
    unique_docs = deduplicate_documents(docs)
    return unique_docs.join(
        keep_ids_df, unique_docs["doc_id"] == keep_ids_df["component_id"], "left_semi"
    )
