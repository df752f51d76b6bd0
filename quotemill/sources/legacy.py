"""Parse the legacy price export, which stores IDs and timestamps as strings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, trim, unix_date, when

from quotemill.functions.clock import DAY_HOURS, bucket_time
from quotemill.schemas import QUOTE_MEASURES
from quotemill.sources.payloads import parse_item_id

# An on-the-hour legacy timestamp, such as 2022-03-01 14:00:00 or 2022-03-01 14:00:00.000000.
_WHOLE_HOUR_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):00:00(\.000000)?\z"
)


class LegacyParseResult(NamedTuple):
    """The accepted and rejected rows of a legacy export."""

    accepted: DataFrame
    rejected: DataFrame


def _parse_hour(text: Column) -> Column:
    epoch_day = unix_date(substring(text, 1, 10).try_cast("date"))
    hour = substring(text, 12, 2).try_cast("bigint")
    return when(
        text.rlike(_WHOLE_HOUR_PATTERN),
        bucket_time(epoch_day.cast("bigint") * DAY_HOURS + hour),
    )


def normalize_types(legacy_df: DataFrame) -> LegacyParseResult:
    """Split an export into typed rows and rejected rows, which keep their raw values plus a reason.

    IDs and timestamps are trimmed before parsing. Duplicate quotes and null measures are kept.
    """
    item_id = parse_item_id(trim("item_id"))
    hour = _parse_hour(trim("datetime"))
    reason = (
        when(col("item_id").isNull(), "missing_item_id")
        .when(item_id.isNull(), "unreadable_item_id")
        .when(col("datetime").isNull(), "missing_datetime")
        .when(hour.isNull(), "unreadable_datetime")
    )
    typed_df = legacy_df.select(
        "row_id", item_id.alias("item_id"), hour.alias("datetime"), *QUOTE_MEASURES
    )
    return LegacyParseResult(
        accepted=typed_df.dropna(subset=["item_id", "datetime"]),
        rejected=legacy_df.withColumn("reason", reason).where(
            col("reason").isNotNull()
        ),
    )
