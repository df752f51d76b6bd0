"""Summarize clusters from a DataFrame that maps ``item_id`` to ``cluster``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from quotemill.functions.measures import seeded_sort_key
from quotemill.operators.clustering import Centroids, centroid_table
from quotemill.operators.explore import SEED


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Count items per cluster and rank by size (1 is largest), breaking ties by lower cluster ID."""
    sizes = labels.groupBy("cluster").agg(count("*").alias("item_count"))
    sorted_sizes = sort_array(
        collect_list(struct(-col("item_count"), "cluster", "item_count"))
    )
    return (
        sizes.agg(sorted_sizes.alias("sizes"))
        .select(posexplode("sizes").alias("position", "size"))
        .select(
            "size.cluster", "size.item_count", (col("position") + 1).alias("size_rank")
        )
    )


def centroid_points(labels: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per centroid point, with the number of items in its cluster."""
    sizes = labels.groupBy("cluster").agg(count("*").alias("item_count"))
    return (
        centroid_table(labels.sparkSession, centroids)
        .withColumnRenamed("centroid_id", "cluster")
        .join(sizes, "cluster", "left")
        .select(
            "cluster",
            posexplode("series").alias("point_index", "point_value"),
            "item_count",
        )
        .fillna({"item_count": 0})
    )


def sample_per_cluster(labels: DataFrame, size: int = 7, seed: int = SEED) -> DataFrame:
    """Deterministically sample up to ``size`` members of each cluster.

    Spark applies the limit in each task before the shuffle, so a large cluster doesn't cause skew.
    """
    sample_window = Window.partitionBy("cluster").orderBy(
        seeded_sort_key(seed), "item_id"
    )
    ranked = labels.withColumn("draw_rank", row_number().over(sample_window))
    return ranked.where(col("draw_rank") <= size).drop("draw_rank")


def cluster_member_series(
    scaled_panel: DataFrame,
    labels: DataFrame,
    cluster: int | None = None,
    size: int = 7,
    seed: int = SEED,
) -> DataFrame:
    """Return the full scaled series of sampled members of ``cluster`` (default: all clusters)."""
    if cluster is not None:
        labels = labels.where(col("cluster") == cluster)
    members = sample_per_cluster(labels.select("item_id", "cluster"), size, seed)
    return scaled_panel.join(members, "item_id").select(
        "cluster", "item_id", "name", "datetime", "price_scaled"
    )


def cluster_price_profiles(scaled_panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute mean, min and max scaled price per cluster and datetime, without time warping."""
    return (
        scaled_panel.join(labels.select("item_id", "cluster"), "item_id")
        .groupBy("cluster", "datetime")
        .agg(
            count("price_scaled").alias("item_count"),
            avg("price_scaled").alias("mean_scaled"),
            F.min("price_scaled").alias("min_scaled"),
            F.max("price_scaled").alias("max_scaled"),
        )
    )
