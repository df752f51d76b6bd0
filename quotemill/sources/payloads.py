"""Parse the price service's JSON responses into typed rows. Invalid payloads never fail a job."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    max_by,
    min_by,
    posexplode,
    struct,
    timestamp_seconds,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from quotemill import schemas
from quotemill.functions import strict_json
from quotemill.schemas import QUOTE_KEY, QUOTE_MEASURES

# Maps each quote measure to its JSON field name and the parser that enforces its type.
QUOTE_JSON_FIELDS = {
    "avg_high_price": ("avgHighPrice", strict_json.as_number),
    "high_price_volume": ("highPriceVolume", strict_json.as_integer),
    "avg_low_price": ("avgLowPrice", strict_json.as_number),
    "low_price_volume": ("lowPriceVolume", strict_json.as_integer),
}

_RAW_QUOTE_SCHEMA = schemas.record(
    **{json_field: VariantType() for json_field, _ in QUOTE_JSON_FIELDS.values()}
)
_RAW_QUOTE_MAP_TYPE = MapType(schemas.STRING, _RAW_QUOTE_SCHEMA)


def parse_item_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits, which always fits in a bigint. Return null otherwise."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def union_snapshots(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df,
    )


def explode_snapshot_entries(payloads_df: DataFrame) -> DataFrame:
    """Explode payloads into one row per entry, keeping one row for a payload with no entries.

    ``datetime`` is the requested hour, since the response's own timestamp can be wrong. IDs and
    measures of the wrong type become null. ``fault`` holds the rejection reason, and only rejected
    payloads retain their raw text.
    """
    raw_json = col("payload")
    parsed_json = col("sealed")
    data = col("data")
    rejection_reason = (
        when(raw_json.isNull() | raw_json.rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(~strict_json.is_well_formed(parsed_json, raw_json), "malformed")
        .when(data.isNull(), "no_data")
    )
    validated_df = (
        payloads_df.withColumn("sealed", strict_json.parse_with_checksum(raw_json))
        .withColumn(
            "data", strict_json.extract(parsed_json, ".data", _RAW_QUOTE_MAP_TYPE)
        )
        .withColumn("fault", rejection_reason)
    )
    is_valid = col("fault").isNull()
    entries_df = validated_df.withColumn("payload", when(~is_valid, raw_json)).select(
        *payloads_df.columns,
        "fault",
        explode_outer(when(is_valid, data)).alias("key", "quote"),
    )
    return entries_df.select(
        *payloads_df.columns,
        "fault",
        "key",
        parse_item_id(col("key")).alias("item_id"),
        timestamp_seconds("hour_epoch").alias("datetime"),
        *[
            parser(col("quote")[json_field]).alias(measure)
            for measure, (json_field, parser) in QUOTE_JSON_FIELDS.items()
        ],
    )


def is_complete() -> Column:
    """Return a predicate that is true when ``item_id`` and all four measures are non-null."""
    return reduce(
        operator.and_, [isnotnull(name) for name in ["item_id", *QUOTE_MEASURES]]
    )


def drop_incomplete_quotes(quotes_df: DataFrame) -> DataFrame:
    """Drop quotes missing an item ID or a measure, such as hours in which only one side traded."""
    return quotes_df.where(is_complete())


def get_first_fetched_quotes(entries_df: DataFrame) -> DataFrame:
    """Deduplicate complete quotes by item and hour, keeping the lowest ``snapshot_id``."""
    return (
        drop_incomplete_quotes(entries_df)
        .groupBy(QUOTE_KEY)
        .agg(
            *[
                min_by(measure, "snapshot_id").alias(measure)
                for measure in QUOTE_MEASURES
            ],
            F.min("snapshot_id").alias("snapshot_id"),
        )
    )


def parse_snapshots(payloads_df: DataFrame) -> DataFrame:
    """Parse payloads into one quote per item and hour, matching the price table schema."""
    return get_first_fetched_quotes(explode_snapshot_entries(payloads_df)).drop(
        "snapshot_id"
    )


def rejected_payloads(entries_df: DataFrame) -> DataFrame:
    """Return the failed fetches in ``entries_df``, matching the quarantine table schema."""
    rejected_df = entries_df.where(col("fault").isNotNull()).withColumn(
        "status", col("fault")
    )
    return rejected_df.select(schemas.REJECTED_PAYLOADS_SCHEMA.names)


def classify_snapshots(entries_df: DataFrame) -> DataFrame:
    """Return the status, entry count and complete quote count for each fetch.

    'blank', 'malformed' and 'no_data' are retryable failures. 'empty' is a valid response with no
    usable quotes, and 'ok' is a valid response with at least one.
    """
    complete_count = count_if(is_complete())
    status = coalesce("fault", when(complete_count > 0, "ok").otherwise("empty"))
    return entries_df.groupBy(
        *schemas.SNAPSHOT_PAYLOADS_SCHEMA.names, "datetime", "fault"
    ).agg(
        status.alias("status"),
        count("key").alias("entry_count"),
        complete_count.alias("complete_count"),
    )


def parse_item_mapping(
    payloads_df: DataFrame, schema: StructType = schemas.CATALOG_SCHEMA
) -> DataFrame:
    """Parse downloaded item lists and return the latest record for each item ID.

    Records are not merged, so a field missing from the latest one is null even if an older record
    has it. Pass a wider ``schema`` to keep more fields than the catalog does.
    ``ITEM_RECORDS_SCHEMA`` keeps all of them.
    """
    raw_json = col("payload")
    parsed_json = col("sealed")
    record = col("record")
    records = strict_json.extract(parsed_json, "", ArrayType(VariantType()))
    well_formed_records = when(
        strict_json.is_well_formed(parsed_json, raw_json), records
    )

    def extract_field(field: StructField) -> Column:
        json_path = (
            "$"
            if field == schemas.ITEM_RECORDS_SCHEMA["record"]
            else f'$["{field.name}"]'
        )
        return try_variant_get(record, json_path, field.dataType.json()).alias(
            field.name
        )

    return (
        payloads_df.withColumn("sealed", strict_json.parse_with_checksum(raw_json))
        .select(
            "mapping_id", posexplode(well_formed_records).alias("position", "record")
        )
        .withColumn(
            "id", strict_json.as_integer(try_variant_get(record, "$.id", "variant"))
        )
        .where(col("id").isNotNull())
        .groupBy("id")
        .agg(max_by(record, struct("mapping_id", "position")).alias("record"))
        .select("id", *[extract_field(field) for field in schema if field.name != "id"])
    )
