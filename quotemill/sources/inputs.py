"""Readers for input tables, stored as ``<name>.parquet`` files or directories under one path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.session import resolve_workdir
from quotemill.sources.files import Folder
from quotemill.sources.store import PriceStore
from quotemill.sources.table import Table


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a data directory using explicit schemas.

    If the directory contains a price store, its current prices, catalog and blacklist take
    precedence over the plain Parquet tables, so analyses include data loaded by updates.

    The tables store UTC timestamps without a time zone. Creating an instance sets the session
    time zone to UTC so that results are displayed as stored.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def path(self, table_name: str) -> str:
        """Return the Parquet path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def prices(self) -> DataFrame:
        """Read hourly quotes. Rows with the same item and hour are exact duplicates."""
        return self._current(
            "hourly_prices", PriceStore(self.spark, self.folder).prices
        )

    def catalog(self) -> DataFrame:
        """Read item names and descriptions, one row per ID."""
        return self._current(
            "item_catalog", PriceStore(self.spark, self.folder).catalog
        )

    def blacklist(self) -> DataFrame:
        """Read the hours known to have no usable quotes."""
        return self._current(
            "hour_blacklist", PriceStore(self.spark, self.folder).blacklist
        )

    def snapshots(self) -> DataFrame:
        """Read raw price service responses, one row per fetch.

        JSON compresses well but is slow to parse, so small inputs are repartitioned to use all
        cores.
        """
        df = self._scan("snapshot_payloads", schemas.SNAPSHOT_PAYLOADS_SCHEMA)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() >= parallelism
            else df.repartition(parallelism)
        )

    def mappings(self) -> DataFrame:
        """Read raw pages of the item list, one row per fetch."""
        return self._scan("mapping_payloads", schemas.MAPPING_PAYLOADS_SCHEMA)

    def legacy_prices(self) -> DataFrame:
        """Read the legacy price export, which stores IDs and timestamps as strings."""
        return self._scan("legacy_prices", schemas.LEGACY_PRICES_SCHEMA)

    def chart_requests(self) -> DataFrame:
        """Read dashboard requests that select by item name."""
        return self._scan("chart_requests", schemas.CHART_REQUESTS_SCHEMA)

    def slice_requests(self) -> DataFrame:
        """Read dashboard requests that select by item ID and date range."""
        return self._scan("slice_requests", schemas.SLICE_REQUESTS_SCHEMA)

    def start_centroids(self) -> DataFrame:
        """Read the initial centroids for clustering."""
        return self._scan("start_centroids", schemas.CENTROIDS_SCHEMA)

    def has_store(self) -> bool:
        """Return whether the data directory contains a price store."""
        return PriceStore(self.spark, self.folder).exists()

    def state(self) -> dict[str, str]:
        """Return change-detection fingerprints for the prices and catalog without reading rows."""
        store = PriceStore(self.spark, self.folder)
        tables = {"hourly_prices": store.prices, "item_catalog": store.catalog}
        return {
            table_name: (
                table if self._is_stored(table_name, table) else self._plain(table_name)
            ).stamp()
            for table_name, table in tables.items()
        }

    def as_store(self, workdir: str | None = None) -> PriceStore:
        """Return the store in ``workdir``, defaulting to the data directory's store or a new one.

        A new store is initialized from the data directory's prices, catalog and blacklist. Plain
        Parquet tables are read in place and never modified. A missing catalog or blacklist starts
        empty.
        """
        if (source_store := PriceStore(self.spark, self.folder)).exists():
            store = PriceStore(self.spark, workdir or self.folder)
            if not store.exists():
                store.item_records.overwrite(source_store.item_records.read())
                store.blacklist.overwrite(self.blacklist())
                store.prices.overwrite(self.prices())
        else:
            store = PriceStore(self.spark, resolve_workdir(self.spark, workdir))
        store.prices.adopt(self.path("hourly_prices"))
        store.catalog.adopt(self.path("item_catalog"), missing_ok=True)
        store.blacklist.adopt(self.path("hour_blacklist"), missing_ok=True)
        return store

    def _plain(self, table_name: str) -> Folder:
        return Folder(self.spark, self.path(table_name))

    def _is_stored(self, table_name: str, table: Table) -> bool:
        return table.exists() or (
            self.has_store() and not self._plain(table_name).exists()
        )

    def _current(self, table_name: str, table: Table) -> DataFrame:
        return (
            table.read()
            if self._is_stored(table_name, table)
            else self._scan(table_name, table.schema)
        )

    def _scan(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
