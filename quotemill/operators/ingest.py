"""Bootstrap a price store and load landed payloads into it incrementally.

Progress is tracked only in the store's own tables. Each hour's quotes are committed in a single
write, so an update can be interrupted at any point and safely rerun.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import HOUR_SECONDS, TimeLike, to_hour_epoch
from quotemill.operators.hours import (
    ORIGIN,
    filter_by_hours,
    due_hours,
    hours_frame,
    collect_hours,
)
from quotemill.session import materialize
from quotemill.sources import payloads
from quotemill.sources.store import PriceStore

log = logging.getLogger(__name__)

# A new store is seeded with this many calendar hours.
BOOTSTRAP_HOURS = 2


class IngestBatch(NamedTuple):
    """Parsed payload entries, and the hours (in epoch seconds) with and without usable quotes."""

    entries: DataFrame
    quoted_hours: frozenset[int]
    empty_hours: frozenset[int]


def parse_ingest_batch(
    store: PriceStore, snapshots_df: DataFrame, target_hours: Iterable[int]
) -> IngestBatch:
    """Parse the payloads for ``target_hours`` once, and quarantine failed fetches.

    Collects one row per hour. An hour with only failed fetches is neither quoted nor empty.
    """
    entries_df = materialize(
        payloads.explode_snapshot_entries(filter_by_hours(snapshots_df, target_hours))
    )
    hourly_stats = (
        entries_df.groupBy("hour_epoch")
        .agg(
            bool_or(payloads.is_complete()).alias("quoted"),
            bool_or(col("fault").isNull()).alias("answered"),
            count("fault").alias("rejected"),
        )
        .collect()
    )
    rejected_count = sum(row.rejected for row in hourly_stats)
    if rejected_count:
        log.warning(
            "Rejected %d payloads; see %s", rejected_count, store.quarantine.path
        )
        store.quarantine.append_missing(
            payloads.rejected_payloads(entries_df), ["snapshot_id"]
        )
    return IngestBatch(
        entries_df,
        frozenset(row.hour_epoch for row in hourly_stats if row.quoted),
        frozenset(
            row.hour_epoch for row in hourly_stats if row.answered and not row.quoted
        ),
    )


def stored_hours(store: PriceStore) -> set[int]:
    """Return the hours with stored quotes, scanning only prices written after the hour index."""
    unindexed_df = store.prices.written_after(store.hour_index.version().progress)
    return collect_hours(
        unindexed_df.select("datetime").union(
            store.hour_index.read().select("datetime")
        )
    )


def index_hours(store: PriceStore, hours: set[int]) -> None:
    """Overwrite the hour index with ``hours``, the full set in the current price table version."""
    store.hour_index.overwrite(
        hours_frame(store.spark, hours), store.prices.version().number
    )


def _parse_pending_batch(
    store: PriceStore, snapshots_df: DataFrame, missing_hours: set[int]
) -> IngestBatch:
    """Parse the payloads for ``missing_hours``, excluding blacklisted hours."""
    return parse_ingest_batch(
        store, snapshots_df, missing_hours - collect_hours(store.blacklist.read())
    )


def _blacklist(store: PriceStore, hours: frozenset[int]) -> None:
    if hours:
        store.blacklist.append(hours_frame(store.spark, hours))
        log.info("Blacklisted %d empty hours", len(hours))


def blacklist_empty_hours(
    store: PriceStore,
    snapshots_df: DataFrame,
    now: TimeLike | None,
    origin: TimeLike = ORIGIN,
) -> None:
    """Blacklist pending hours whose successful fetches had no usable quotes. Loads no prices."""
    missing_hours = set(due_hours(now, origin)) - stored_hours(store)
    _blacklist(
        store, _parse_pending_batch(store, snapshots_df, missing_hours).empty_hours
    )


def bootstrap_store(
    store: PriceStore,
    snapshots_df: DataFrame,
    mappings_df: DataFrame,
    origin: TimeLike = ORIGIN,
) -> None:
    """Create the store from the first calendar hours and the item mapping, if it doesn't exist."""
    if store.exists():
        return
    first_hour = to_hour_epoch(origin)
    initial_hours = [
        first_hour + offset * HOUR_SECONDS for offset in range(BOOTSTRAP_HOURS)
    ]
    store.item_records.overwrite(
        payloads.parse_item_mapping(mappings_df, store.item_records.schema)
    )
    store.blacklist.overwrite(create_local_df(store.spark, store.blacklist.schema))
    store.prices.overwrite(
        payloads.get_first_fetched_quotes(
            parse_ingest_batch(store, snapshots_df, initial_hours).entries
        )
    )


def backfill_pending_hours(
    store: PriceStore,
    snapshots_df: DataFrame,
    now: TimeLike | None,
    origin: TimeLike = ORIGIN,
    writes: int = 1,
) -> Iterator[list[int]]:
    """Load the pending hours oldest first, yielding the hours of each write after it commits.

    A large backfill can be split into several ``writes`` so that a failure loses less work. Hours
    that were fetched successfully but had no usable quotes are blacklisted at the end.
    """
    if writes < 1:
        raise ValueError(f"An update needs at least one write: {writes}")
    existing_hours = stored_hours(store)
    batch = _parse_pending_batch(
        store, snapshots_df, set(due_hours(now, origin)) - existing_hours
    )

    hours = sorted(batch.quoted_hours)
    chunk_size = max(1, math.ceil(len(hours) / writes))
    for start in range(0, len(hours), chunk_size):
        chunk = hours[start : start + chunk_size]
        entries_df = batch.entries.where(col("hour_epoch").between(chunk[0], chunk[-1]))
        store.prices.append(payloads.get_first_fetched_quotes(entries_df))
        yield chunk
    _blacklist(store, batch.empty_hours)
    if hours:
        index_hours(store, existing_hours | batch.quoted_hours)


def incremental_update(
    store: PriceStore,
    snapshots_df: DataFrame,
    now: TimeLike | None,
    origin: TimeLike = ORIGIN,
    writes: int = 1,
) -> DataFrame:
    """Run :func:`backfill_pending_hours` to completion and read back the appended quotes."""
    start_version = store.prices.version().number
    for hours in backfill_pending_hours(store, snapshots_df, now, origin, writes):
        log.info("Stored %d hours", len(hours))
    return store.prices.written_after(start_version)
