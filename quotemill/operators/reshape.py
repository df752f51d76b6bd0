"""Reshape a long-format panel of scaled prices into per-item vectors or a time-by-item matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    floor,
    size,
    sort_array,
    struct,
)

from quotemill.operators.distribute import with_row_index

# Number of items per matrix block, which amounts to 32 KB per row.
BLOCK_WIDTH = 4096


def collect_ordered_list(value_col: str, order_col: str) -> Column:
    """Collect ``value_col``, including nulls, into an array sorted by ``order_col`` ascending."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def build_item_lookup(panel: DataFrame) -> DataFrame:
    """Return the distinct item ids and names in the panel."""
    return panel.select("item_id", "name").distinct()


def build_series_vectors(scaled_panel: DataFrame) -> DataFrame:
    """Collect each item's non-null ``price_scaled`` values into a time-ordered vector.

    The time range bounds the length. Items with no such values (e.g. constant prices) are omitted.
    """
    return (
        scaled_panel.where(col("price_scaled").isNotNull())
        .groupBy("item_id", "name")
        .agg(collect_ordered_list("price_scaled", "datetime").alias("series"))
        .select("item_id", "name", size("series").alias("point_count"), "series")
    )


def matrix_header(scaled_panel: DataFrame) -> DataFrame:
    """Assign each item a column ``position`` in the matrix, ordered by name and then by id."""
    header = with_row_index(
        build_item_lookup(scaled_panel), ["name", "item_id"], "position"
    )
    return header.select("position", "item_id", "name")


def build_matrix_blocks(
    scaled_panel: DataFrame, header: DataFrame, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Build the time-by-item matrix in blocks of ``width`` items, which scales to any item count.

    The panel must be dense like the clean panel, with a row for every item and datetime.
    """
    return (
        scaled_panel.join(header.select("item_id", "position"), "item_id")
        .groupBy("datetime", floor(col("position") / width).alias("block"))
        .agg(
            collect_ordered_list("price_scaled", "position").alias("prices_scaled"),
            count("price_scaled").alias("value_count"),
        )
    )


def pivot_wide(
    scaled_panel: DataFrame, header: DataFrame, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Pivot to one row per datetime, with each item's scaled price at its position in ``header``.

    Rows are concatenated from sorted blocks, so no task sorts all of a row's values. Row size still
    grows by 8 bytes per item; for very large markets, export :func:`build_matrix_blocks` instead.
    """
    return (
        build_matrix_blocks(scaled_panel, header, width)
        .groupBy("datetime")
        .agg(
            flatten(collect_ordered_list("prices_scaled", "block")).alias(
                "prices_scaled"
            ),
            F.sum("value_count").alias("value_count"),
        )
    )
