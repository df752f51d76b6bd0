"""The price store: quotes, the item catalog, the empty-hour blacklist and quarantined payloads."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.sources.table import Table


class PriceStore:
    """The tables stored under ``path``. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.prices = Table(spark, f"{path}/prices", schemas.PRICES_SCHEMA, by_day=True)
        self.catalog = Table(spark, f"{path}/items", schemas.CATALOG_SCHEMA)
        # The same table as ``catalog``, with each item's full downloaded record (null if none).
        self.item_records = Table(spark, f"{path}/items", schemas.ITEM_RECORDS_SCHEMA)
        self.blacklist = Table(spark, f"{path}/blacklist", schemas.HOURS_SCHEMA)
        self.quarantine = Table(
            spark, f"{path}/rejected_payloads", schemas.REJECTED_PAYLOADS_SCHEMA
        )
        # Index of the hours in ``prices`` as of a given version, so updates avoid a full scan.
        self.hour_index = Table(spark, f"{path}/stored_hours", schemas.HOURS_SCHEMA)

    def exists(self) -> bool:
        """Return whether the store exists. Creation completes with the first commit of prices."""
        return self.prices.exists()

    def run_sql(
        self, statement: str, parameters: dict[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL over the stored data via the views ``prices``, ``items`` and ``blacklist``.

        ``prices`` includes its partition column, ``utc_day``, and ``items`` exposes all item fields
        in ``record``, a map of variants. ``parameters`` are bound to ``:name`` markers.
        """
        self.prices.read(with_day=True).createOrReplaceTempView("prices")
        self.item_records.read().createOrReplaceTempView("items")
        self.blacklist.read().createOrReplaceTempView("blacklist")
        return self.spark.sql(statement, args=parameters)
