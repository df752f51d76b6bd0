"""Jobs that compare and cluster item price series by shape using dynamic time warping (DTW)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.operators import cluster_reports, clustering, neighbors
from quotemill.operators.distribute import ensure_min_partitions
from quotemill.operators.explore import SEED
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.reshape import build_series_vectors
from quotemill.plans.exploration import standardize_prices
from quotemill.session import materialize, resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import Table


def _load_series(
    spark: SparkSession, data_dir: str, workdir: str | None, rules: CleaningConfig
) -> DataFrame:
    return ensure_min_partitions(
        build_series_vectors(standardize_prices(spark, data_dir, workdir, rules))
    )


def _load_initial_centroids(spark: SparkSession, data_dir: str) -> clustering.Centroids:
    return clustering.read_centroids(Inputs(spark, data_dir).start_centroids())


def cluster_items(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    iterations: int = 5,
    averaging_steps: int = 5,
    seed: int = SEED,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Cluster items with DTW k-means and return each item's cluster, centroid and distance."""
    kmeans_config = clustering.KMeansConfig(iterations, averaging_steps)
    series = _load_series(spark, data_dir, workdir, rules)
    centroids, labeled = clustering.cluster_series(series, k, seed, kmeans_config)
    return clustering.with_centroid(labeled, centroids).select(
        "item_id", "name", col("cluster").cast("int"), "centroid", "distance"
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = (3, 5, 8),
    seed: int = SEED,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Cluster with several cluster counts, to see from the inertia how many shapes there are."""
    return clustering.cluster_count_sweep(
        _load_series(spark, data_dir, workdir, rules), counts, seed
    )


def dtw_distances(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compute the DTW distance from each item's series to each initial centroid."""
    series = _load_series(spark, data_dir, workdir, rules)
    return clustering.dtw_distances(series, _load_initial_centroids(spark, data_dir))


def dtw_assign(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Assign each item to the nearest initial centroid."""
    standardized = standardize_prices(spark, data_dir, workdir, rules)
    return clustering.compute_cluster_labels(
        standardized, _load_initial_centroids(spark, data_dir)
    )


def dtw_barycenters(
    spark: SparkSession,
    data_dir: str,
    averaging_steps: int = 5,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compute the DTW barycenter of the series assigned to each initial centroid."""
    initial_centroids = _load_initial_centroids(spark, data_dir)
    labeled = materialize(
        clustering.dtw_assign(
            _load_series(spark, data_dir, workdir, rules), initial_centroids
        )
    )
    barycenters = clustering.dtw_barycenters(
        labeled, initial_centroids, averaging_steps
    )
    return cluster_reports.centroid_points(labeled, barycenters)


def dtw_kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    iterations: int = 5,
    averaging_steps: int = 5,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Refit from the saved centroids, falling back to the initial ones, and save the new ones."""
    centroid_table = Table(
        spark, f"{resolve_workdir(spark, workdir)}/centroids", schemas.CENTROIDS_SCHEMA
    )
    initial_centroids = (
        centroid_table.read()
        if centroid_table.exists()
        else Inputs(spark, data_dir).start_centroids()
    )
    kmeans_config = clustering.KMeansConfig(iterations, averaging_steps)
    series = _load_series(spark, data_dir, workdir, rules)
    result = clustering.dtw_kmeans(
        series, clustering.read_centroids(initial_centroids), kmeans_config
    )
    centroid_table.overwrite(clustering.centroid_table(spark, result.centroids))
    return result.labeled.select("item_id", "name", "cluster", "distance")


def cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Count the items assigned to each initial centroid, largest cluster first."""
    return cluster_reports.cluster_sizes(dtw_assign(spark, data_dir, workdir, rules))


def cluster_member_series(
    spark: SparkSession,
    data_dir: str,
    cluster: int | None = None,
    size: int = 7,
    seed: int = SEED,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Sample standardized series from the given cluster, or from every cluster, for plotting."""
    standardized = standardize_prices(spark, data_dir, workdir, rules)
    labels = clustering.compute_cluster_labels(
        standardized, _load_initial_centroids(spark, data_dir)
    )
    return cluster_reports.cluster_member_series(
        standardized, labels, cluster, size, seed
    )


def cluster_price_profiles(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compute the mean and range of standardized prices per cluster and timestamp."""
    standardized = standardize_prices(spark, data_dir, workdir, rules)
    labels = clustering.compute_cluster_labels(
        standardized, _load_initial_centroids(spark, data_dir)
    )
    return cluster_reports.cluster_price_profiles(standardized, labels)


def similar_items(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Find up to `count` neighbors per item with similar standardized price series."""
    return neighbors.find_similar_items(
        _load_series(spark, data_dir, workdir, rules), count
    )
