"""A versioned Parquet table with atomic commits.

Spark writes each change to a new directory. A small JSON manifest then lists the directories
that make up the new version::

    prices/data/write=5f0c.../utc_day=2022-01-01/part-....parquet
    prices/versions/00000001.json

If a job fails before publishing the manifest, the previous version remains current. Files are
never deleted, so readers of older versions are unaffected. Assumes one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import bucket_number, timestamp_literal, utc_day
from quotemill.session import materialize
from quotemill.sources.files import Folder

DAY_PARTITION_COLUMN = "utc_day"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table's contents after a commit."""

    number: int = 0
    # Maps each active data directory to the version that added it.
    folders: dict[str, int] = field(default_factory=dict)
    # Path of the external Parquet data that the table was initialized from and reads in place.
    adopted: str | None = None
    # The last source version processed by an incremental job. It is committed atomically with
    # the data, so a retry never sees one without the other.
    progress: int = 0


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct UTC days of ``datetime``: at most 366 per year of history."""
    return {day for (day,) in df.select(utc_day("datetime")).distinct().collect()}


def build_hour_filter(df: DataFrame) -> Column:
    """Build a never-null predicate for whether ``datetime`` falls in an hour present in ``df``.

    Only those rows can match ``df`` in a join, so the rest can skip the shuffle. The number of
    hours collected to the driver is bounded by the date range.
    """
    hour = bucket_number("datetime")
    hour_rows = df.select(hour.alias("hour")).dropna().distinct().collect()
    return hour.isNotNull() & hour.isin(sorted(row.hour for row in hour_rows))


def _parse_partition_date(partition_dir: str) -> date:
    return date.fromisoformat(partition_dir.rpartition("=")[2])


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``, partitioned by the UTC day of ``datetime`` if ``by_day``.

    Partitioned writes shuffle by day. Disable ``rebalance`` if the caller has already done so.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_day: bool = False
    rebalance: bool = True

    def version(self) -> TableVersion:
        """Return the current version. Version 0 means the table has never been written."""
        log_dir = Folder(self.spark, f"{self.path}/versions")
        manifests = [name for name in log_dir.names() if name.endswith(".json")]
        return (
            TableVersion(**json.loads(log_dir.read_text(manifests[-1])))
            if manifests
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def stamp(self) -> str:
        """Return a fingerprint that changes on every commit or when the external data changes."""
        version = self.version()
        external_fingerprint = (
            version.adopted and Folder(self.spark, version.adopted).stamp()
        )
        latest_dir = max(version.folders, key=version.folders.get, default=None)
        return f"version {version.number}, newest folder {latest_dir}, adopted {external_fingerprint}"

    def read(
        self, days: Collection[date] | None = None, with_day: bool = False
    ) -> DataFrame:
        """Read the table, optionally restricted to ``days``. A missing table reads as empty.

        ``with_day`` includes the ``utc_day`` column, which can be filtered for partition pruning.
        """
        version = self.version()
        df = self._scan(
            [
                d
                for d in version.folders
                if days is None or _parse_partition_date(d) in days
            ]
        )
        if version.adopted and (days is None or days):
            df = df.unionByName(self._scan_adopted(version.adopted, days))
        return df if with_day else df.select(self.schema.names)

    def written_after(self, version_number: int) -> DataFrame:
        """Return the current rows that were written after ``version_number``."""
        if version_number == 0:
            return self.read()
        data_dirs = [
            d
            for d, added_version in self.version().folders.items()
            if added_version > version_number
        ]
        return self._scan(data_dirs).select(self.schema.names)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories for a retention job to delete between writes."""
        active_dirs = {d.partition("/")[0] for d in self.version().folders}
        names = Folder(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in names if name not in active_dirs]

    def adopt(self, parquet_path: str, missing_ok: bool = False) -> None:
        """Initialize the table from external Parquet data without copying. No-op if it exists."""
        if self.exists():
            return
        source = Folder(self.spark, parquet_path)
        if source.exists():
            self._publish(TableVersion(number=1, adopted=source.address()))
        elif not missing_ok:
            raise FileNotFoundError(
                f"There is no table to start from at {parquet_path}"
            )

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(self.version(), df, progress)

    def overwrite(self, df: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(replace(self.version(), folders={}, adopted=None), df, progress)

    def replace_days(
        self, df: DataFrame, days: Collection[date], progress: int | None = None
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, leaving other partitions unchanged."""
        version = self.version()
        if version.adopted:
            # External data has no day partitions, so the first replacement rewrites all of it.
            other_days_df = (
                self.read(with_day=True)
                .where(~col(DAY_PARTITION_COLUMN).isin(list(days)))
                .drop(DAY_PARTITION_COLUMN)
            )
            self.overwrite(
                other_days_df.unionByName(df.select(self.schema.names)), progress
            )
            return
        retained_dirs = {
            d: added_version
            for d, added_version in version.folders.items()
            if _parse_partition_date(d) not in days
        }
        self._commit(replace(version, folders=retained_dirs), df, progress)

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], progress: int | None = None
    ) -> None:
        """Upsert ``df``, which must be unique on ``key_columns``, replacing matching rows.

        A partitioned table rewrites only the days in ``df``, so its key must include ``datetime``.
        """
        df = materialize(df.select(self.schema.names))
        if df.isEmpty():
            return

        def merge_into(target_df: DataFrame) -> DataFrame:
            return target_df.join(df, list(key_columns), "left_anti").unionByName(df)

        if self.by_day:
            days = collect_distinct_days(df)
            hour_filter = build_hour_filter(df)
            existing_df = self.read(days)
            merged_df = merge_into(existing_df.where(hour_filter)).unionByName(
                existing_df.where(~hour_filter)
            )
            self.replace_days(merged_df, days, progress)
        else:
            self.overwrite(merge_into(self.read()).hint("rebalance"), progress)

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table, so retries are idempotent."""
        df, days = df.select(self.schema.names), None
        if self.by_day:
            df = materialize(df)
            days = collect_distinct_days(df)
        if self.exists():
            df = df.join(
                self.read(days).select(*key_columns).distinct(),
                list(key_columns),
                "left_anti",
            )
        new_df = materialize(df if self.by_day else df.hint("rebalance"))
        if not new_df.isEmpty():
            self.append(new_df)

    def _scan(self, data_dirs: list[str]) -> DataFrame:
        schema = (
            schemas.record(self.schema, utc_day=DateType())
            if self.by_day
            else self.schema
        )
        if not data_dirs:
            return create_local_df(self.spark, schema)
        reader = self.spark.read.schema(schemas.record(schema, write=schemas.STRING))
        paths = [f"{self.path}/data/{d}" for d in data_dirs]
        return (
            reader.option("basePath", f"{self.path}/data").parquet(*paths).drop("write")
        )

    def _scan_adopted(self, path: str, days: Collection[date] | None) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(path).select(self.schema.names)
        if self.by_day:
            df = df.withColumn(DAY_PARTITION_COLUMN, utc_day("datetime"))
        if days is None:
            return df
        # The range filter is redundant, but unlike the day list it is pushed down to Parquet stats.
        start = datetime.combine(min(days), time.min)
        end = datetime.combine(max(days), time.max)
        in_range = col("datetime").between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return df.where(in_range & col(DAY_PARTITION_COLUMN).isin(list(days)))

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write={uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{write_dir}"
        df = df.select(self.schema.names)
        if not self.by_day:
            df.write.parquet(output_path)
            return [write_dir]
        output_df = df.withColumn(DAY_PARTITION_COLUMN, utc_day("datetime"))
        if self.rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", DAY_PARTITION_COLUMN)
        output_df.sortWithinPartitions(
            DAY_PARTITION_COLUMN, *schemas.QUOTE_KEY
        ).write.partitionBy(DAY_PARTITION_COLUMN).parquet(output_path)
        names = Folder(self.spark, output_path).names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{DAY_PARTITION_COLUMN}=")
        ]

    def _commit(
        self, base_version: TableVersion, df: DataFrame, progress: int | None
    ) -> None:
        version_number = base_version.number + 1
        data_dirs = base_version.folders | dict.fromkeys(
            self._write(df), version_number
        )
        progress = base_version.progress if progress is None else progress
        self._publish(
            TableVersion(version_number, data_dirs, base_version.adopted, progress)
        )

    def _publish(self, version: TableVersion) -> None:
        log_dir = Folder(self.spark, f"{self.path}/versions")
        log_dir.publish_text(
            f"{version.number:08d}.json", json.dumps(asdict(version), indent=1)
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the result."""
    table = Table(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()
