"""Explicit schemas for all inputs and outputs. Schema inference is never used.

Timestamps are UTC instants. Missing values are null, never NaN.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
SERIES_TYPE = ArrayType(DOUBLE)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


QUOTE_MEASURES_SCHEMA = record(
    avg_high_price=DOUBLE,
    high_price_volume=LONG,
    avg_low_price=DOUBLE,
    low_price_volume=LONG,
)

QUOTE_KEY = ["item_id", "datetime"]
QUOTE_MEASURES = QUOTE_MEASURES_SCHEMA.fieldNames()
# The only quote columns required by the liquidity and coverage screens.
ACTIVITY_COLUMNS = [*QUOTE_KEY, "avg_high_price", "high_price_volume"]
PANEL_MEASURES = ["price", "margin", "volume"]

PRICES_SCHEMA = record(record(item_id=LONG, datetime=TIMESTAMP), QUOTE_MEASURES_SCHEMA)
CATALOG_SCHEMA = record(id=LONG, name=STRING, description=STRING)
FETCHED_PRICES_SCHEMA = record(PRICES_SCHEMA, snapshot_id=LONG)
# Use a map: a single variant would be shredded on write, which can turn integers into decimals.
ITEM_RECORDS_SCHEMA = record(CATALOG_SCHEMA, record=MapType(STRING, VariantType()))
HOURS_SCHEMA = record(datetime=TIMESTAMP, hour_epoch=LONG)

SNAPSHOT_PAYLOADS_SCHEMA = record(
    snapshot_id=LONG, hour_epoch=LONG, fetched_at=TIMESTAMP, payload=STRING
)
REJECTED_PAYLOADS_SCHEMA = record(SNAPSHOT_PAYLOADS_SCHEMA, status=STRING)
MAPPING_PAYLOADS_SCHEMA = record(mapping_id=LONG, fetched_at=TIMESTAMP, payload=STRING)

LEGACY_PRICES_SCHEMA = record(
    record(row_id=LONG, frame_index=LONG, item_id=STRING, datetime=STRING),
    QUOTE_MEASURES_SCHEMA,
)
REJECTED_LEGACY_PRICES_SCHEMA = record(LEGACY_PRICES_SCHEMA, reason=STRING)

CHART_REQUESTS_SCHEMA = record(request_id=LONG, item_names=ArrayType(STRING))
SLICE_REQUESTS_SCHEMA = record(
    request_id=LONG, item_ids=ArrayType(LONG), start_date=TIMESTAMP, end_date=TIMESTAMP
)

CENTROIDS_SCHEMA = record(centroid_id=LONG, series=SERIES_TYPE)
FORECASTS_SCHEMA = record(
    item_id=LONG, name=STRING, step=INT, datetime=TIMESTAMP, predicted=DOUBLE
)
