"""UTC time arithmetic. It works on epoch numbers, so the session's time zone has no effect."""

import os
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS

TimeLike = datetime | str

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: TimeLike) -> datetime:
    """A datetime or ISO text as an aware datetime. One without a zone is taken to be UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def current_time() -> datetime:
    """The clock's time, unless the variable QUOTEMILL_NOW pins it to repeat a past run."""
    return as_utc(os.environ.get("QUOTEMILL_NOW") or datetime.now(UTC))


def to_hour_epoch(moment: TimeLike) -> int:
    """The start of the moment's hour in epoch seconds."""
    return (as_utc(moment) - _EPOCH) // timedelta(hours=1) * HOUR_SECONDS


def timestamp_literal(moment: TimeLike) -> Column:
    """The moment as a timestamp literal."""
    return timestamp_micros(lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1)))


def bucket_number(time: Column | str, n_hours: int = 1) -> Column:
    """Which ``n_hours``-wide bucket since the epoch holds ``time``."""
    return floor(unix_seconds(time) / (n_hours * HOUR_SECONDS))


def bucket_time(number: Column, n_hours: int = 1) -> Column:
    """The time at which the numbered bucket starts."""
    return timestamp_seconds(number * (n_hours * HOUR_SECONDS))


def bucket_start(time: Column | str, n_hours: int) -> Column:
    """``time`` rounded down to a multiple of ``n_hours`` since the epoch."""
    return bucket_time(bucket_number(time, n_hours), n_hours)


def hour_in_bucket(time: Column | str, n_hours: int) -> Column:
    """How many whole hours ``time`` lies after the start of its bucket."""
    return pmod(bucket_number(time), lit(n_hours)).cast("int")


def hour_bit(time: Column | str, n_hours: int) -> Column:
    """One bit for the hour's place in its bucket, so that ``bit_or`` gathers a set of hours."""
    return call_function("shiftleft", lit(1), hour_in_bucket(time, n_hours))


def utc_day(time: Column | str) -> Column:
    """The UTC date of ``time``."""
    return date_from_unix_date(bucket_number(time, DAY_HOURS).cast("int"))


def check_bucket_width(n_hours: int) -> None:
    """Reject a bucket width that isn't an integer above 1."""
    if not isinstance(n_hours, int) or n_hours <= 1:
        raise ValueError(
            f"The bucket width must be a whole number of hours above 1: {n_hours!r}"
        )


def check_divides_day(n_hours: int) -> None:
    """Reject a bucket width whose buckets don't start at every UTC midnight."""
    check_bucket_width(n_hours)
    if DAY_HOURS % n_hours:
        raise ValueError(f"The bucket width must divide {DAY_HOURS} hours: {n_hours}")
