"""Incrementally ingest snapshots into the price store.

The result matches a batch update regardless of micro-batch boundaries. Two cases need care:

* An hour's pages can span micro-batches. The stream therefore tracks the hours it has started
  ingesting and keeps them open even if they already appear as stored or blacklisted.
* A file is delivered only once, possibly before its hour is due. Such payloads are buffered in a
  table and loaded by a later run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.functions.clock import TimeLike
from quotemill.operators.hours import ORIGIN, due_hours, hours_frame, collect_hours
from quotemill.operators.ingest import index_hours, parse_ingest_batch, stored_hours
from quotemill.sources.payloads import get_first_fetched_quotes
from quotemill.sources.store import PriceStore
from quotemill.sources.table import Table
from quotemill.streaming.fetches import merge_first_fetches, with_snapshot_ids
from quotemill.streaming.landing import process_available_batches


@dataclass
class _HourStatusCache:
    """Ingestion status of each hour, read from the tables once per run instead of per batch."""

    stored: set[int]
    listed: set[int]
    begun: set[int]

    def closed(self) -> set[int]:
        return (self.stored | self.listed) - self.begun


class StreamIngest:
    """Streaming writer for ``store``, with its checkpoint and state tables under ``base_dir``."""

    def __init__(
        self, store: PriceStore, base_dir: str, origin: TimeLike = ORIGIN
    ) -> None:
        self.store = store
        self.origin = origin
        self.checkpoint = f"{base_dir}/checkpoint"
        self.begun = Table(store.spark, f"{base_dir}/begun_hours", schemas.HOURS_SCHEMA)
        self.waiting = Table(
            store.spark,
            f"{base_dir}/waiting_payloads",
            schemas.SNAPSHOT_PAYLOADS_SCHEMA,
        )

    def run(self, snapshots: DataFrame, now: TimeLike | None = None) -> None:
        """Load buffered payloads that are due at ``now``, then process new snapshots.

        Batches may arrive out of order: a quote's earliest fetch takes precedence until the store
        is compacted.
        """
        store = self.store
        due = due_hours(now, self.origin)
        stored_before = stored_hours(store)
        blacklisted = collect_hours(store.blacklist.read())
        status = _HourStatusCache(
            set(stored_before), blacklisted, collect_hours(self.begun.read())
        )
        open_hours = set(due) - status.closed()
        is_early = col("hour_epoch") >= due.stop

        def process_batch(batch_df: DataFrame) -> None:
            self.waiting.append_missing(batch_df.where(is_early), ["snapshot_id"])
            self._load(batch_df, open_hours, status)

        buffered = self.waiting.read()
        if not buffered.where(~is_early).isEmpty():
            self._load(buffered, open_hours, status)
            self.waiting.overwrite(buffered.where(is_early))
        process_available_batches(snapshots, process_batch, self.checkpoint)
        if status.stored != stored_before:
            index_hours(store, status.stored)

    def _load(
        self, snapshots: DataFrame, open_hours: set[int], status: _HourStatusCache
    ) -> None:
        store = self.store
        entries, quoted_hours, empty_hours = parse_ingest_batch(
            store, snapshots, open_hours
        )

        # Mark hours as started first so they remain open if a later write fails.
        if new_hours := (quoted_hours | empty_hours) - status.begun:
            self.begun.append(hours_frame(store.spark, new_hours))
            status.begun |= new_hours

        if quoted_hours & status.stored:
            merge_first_fetches(store.prices, get_first_fetched_quotes(entries))
        elif quoted_hours:
            with_snapshot_ids(store.prices).append(get_first_fetched_quotes(entries))
        status.stored |= quoted_hours

        # A late-arriving page can contain the first quote for an hour blacklisted as empty.
        blacklisted = (status.listed - quoted_hours) | (empty_hours - status.stored)
        if blacklisted != status.listed:
            store.blacklist.overwrite(hours_frame(store.spark, blacklisted))
            status.listed = blacklisted
