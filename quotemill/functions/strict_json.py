"""Strict JSON parsing using Spark's variant type.

Spark's parsers ignore trailing content after the first value, and its casts coerce ``"5"`` to 5.
These helpers do neither, so that a malformed response is not accepted as valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType


def parse_with_checksum(text: Column) -> Column:
    """Parse ``[<text>,<checksum of text>]`` into a variant.

    The checksum is parsed as the second element only if the text is exactly one JSON value.
    """
    checksum = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def is_well_formed(parsed: Column, text: Column) -> Column:
    """Return whether ``text`` is well-formed JSON by verifying its checksum in ``parsed``."""
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def extract(parsed: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at ``path`` (e.g. ``".data"``), or null if missing or not castable."""
    return try_variant_get(parsed, f"$[0]{path}", data_type.json())


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
