"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from quotemill.llm.scratch import Scratch


def _canonical_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct edges oriented so that ``node`` > ``neighbor``, dropping self-loops."""
    oriented = df.select(greatest(src, dst), least(src, dst)).toDF("node", "neighbor")
    return oriented.where(col("node") != col("neighbor")).distinct()


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node IDs. The edge count never grows, and the number of
    iterations is logarithmic in practice. Edges of high-degree nodes are pre-aggregated, and both
    sides of each join are materialized, so adaptive query execution can split skewed partitions.
    """
    edges = scratch.table(_canonical_edges(input_edges, *input_edges.columns))
    node = col("node")
    neighbor = col("neighbor")
    min_neighbor = col("least")
    for large_star in cycle([False, True]):
        symmetric_edges = edges.union(edges.select("neighbor", "node"))
        nodes = symmetric_edges.groupBy("node").agg(F.min(neighbor), count("*"))
        nodes = nodes.toDF("node", "least", "n")
        updates = scratch.table(
            nodes.where((min_neighbor < node) & (col("n") > 1)).drop("n")
        )
        if updates.isEmpty():
            return edges.withColumnRenamed("neighbor", "root")
        if large_star:
            joined = edges.join(
                updates.withColumnRenamed("node", "neighbor"), "neighbor", "left"
            )
            edges = _canonical_edges(joined, node, coalesce(min_neighbor, neighbor))
        else:
            joined = edges.join(updates, "node", "left")
            edges = _canonical_edges(
                joined,
                when(min_neighbor < neighbor, min_neighbor).otherwise(node),
                neighbor,
            )
        edges = scratch.table(edges)


def with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their roots from ``connected_components``."""
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")
