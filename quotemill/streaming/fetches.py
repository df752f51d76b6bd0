"""Deduplicate quotes by keeping the earliest fetch, regardless of arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quotemill.schemas import FETCHED_PRICES_SCHEMA, QUOTE_KEY
from quotemill.session import materialize
from quotemill.sources.table import Table, collect_distinct_days


def with_snapshot_ids(prices: Table) -> Table:
    """Return the table with a ``snapshot_id`` column, null for rows not written by a stream."""
    return replace(prices, schema=FETCHED_PRICES_SCHEMA)


def merge_first_fetches(
    prices: Table, quotes: DataFrame, progress: int | None = None
) -> None:
    """Insert new ``quotes`` and update existing ones for which an earlier fetch has arrived.

    Quotes stored without a ``snapshot_id`` are never updated. Day partitions are rewritten, and
    ``progress`` is recorded, only if at least one quote is updated.
    """
    table = with_snapshot_ids(prices)
    quotes = materialize(quotes)
    stored_by_key = table.read(collect_distinct_days(quotes)).groupBy(QUOTE_KEY)
    existing = stored_by_key.agg(
        F.min("snapshot_id").alias("rival_id"), lit(True).alias("taken")
    )
    is_new_or_earlier = col("taken").isNull() | (col("snapshot_id") < col("rival_id"))
    changes = materialize(
        quotes.join(existing, QUOTE_KEY, "left").where(is_new_or_earlier)
    )
    change_count, update_count = changes.agg(count("*"), count("taken")).first()
    if update_count:
        table.upsert(changes, QUOTE_KEY, progress)
    elif change_count:
        table.append(changes)
