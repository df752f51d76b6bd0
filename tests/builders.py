"""Test data builders. Times are expressed as hours since 2022-01-01 00:00 UTC."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.functions.arrays import create_local_df

START = datetime(2022, 1, 1, tzinfo=UTC)


def at(hour: float) -> datetime:
    return START + timedelta(hours=hour)


def epoch(hour: int) -> int:
    return int(at(hour).timestamp())


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, StructType.fromDDL(schema), list(rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as hours since ``START``."""
    df = df.select(*columns) if columns else df
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    df = df.withColumns(
        {name: (unix_seconds(name) - epoch(0)) / 3600 for name in timestamp_cols}
    )
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def quote(
    item_id: int, hour: int, price: float | None = 100.0, volume: int | None = 10**6
) -> tuple:
    """Build a price row with identical high and low sides. The defaults make the item liquid."""
    return item_id, at(hour), price, volume, price, volume


def prices(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, schemas.PRICES_SCHEMA, list(rows))


def catalog(spark: SparkSession, names: Mapping[int, str | None]) -> DataFrame:
    return create_local_df(
        spark,
        schemas.CATALOG_SCHEMA,
        [(item_id, name, None) for item_id, name in names.items()],
    )


def panel(
    spark: SparkSession, series: Mapping[int, Sequence | Mapping], n_hours: int = 1
) -> DataFrame:
    """Build a panel from each item's prices, given as a sequence or keyed by step."""
    rows = [
        (item_id, f"item {item_id}", at(step * n_hours), price, 1.0, 2.0)
        for item_id, values in series.items()
        for step, price in (
            values.items() if isinstance(values, Mapping) else enumerate(values)
        )
    ]
    measures_ddl = "price double, margin double, volume double"
    return make_df(
        spark, f"item_id long, name string, datetime timestamp, {measures_ddl}", rows
    )


def make_series_df(
    spark: SparkSession, series: Mapping[int, Sequence[float]]
) -> DataFrame:
    rows = [
        (item_id, f"item {item_id}", list(values)) for item_id, values in series.items()
    ]
    return make_df(spark, "item_id long, name string, series array<double>", rows)


def page(quotes: Mapping[int, float | None], volume: int = 1) -> str:
    """Build an API response with each price on both sides; ``None`` gives a one-sided quote."""
    data = {
        item_id: {
            "avgHighPrice": price or 1,
            "highPriceVolume": volume,
            "avgLowPrice": price,
            "lowPriceVolume": volume,
        }
        for item_id, price in quotes.items()
    }
    return json.dumps({"data": data, "timestamp": 0})


def snapshots(
    spark: SparkSession, fetches: Iterable[tuple], first_id: int = 0
) -> DataFrame:
    """Build snapshot payloads from ``(hour, body)`` pairs, assigning sequential IDs."""
    rows = [
        (snapshot_id, epoch(hour), at(hour + 1), body)
        for snapshot_id, (hour, body) in enumerate(fetches, first_id)
    ]
    return create_local_df(spark, schemas.SNAPSHOT_PAYLOADS_SCHEMA, rows)


def mappings(spark: SparkSession, bodies: Iterable[str | None]) -> DataFrame:
    rows = [(payload_id, START, body) for payload_id, body in enumerate(bodies)]
    return create_local_df(spark, schemas.MAPPING_PAYLOADS_SCHEMA, rows)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
