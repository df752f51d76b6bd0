"""Incrementally update the time-bucketed rollup from a stream of quotes."""

from pyspark.sql import DataFrame

from quotemill.operators.rollup import PriceRollup
from quotemill.streaming.landing import process_available_batches


def maintain_rollup(quotes: DataFrame, rollup: PriceRollup) -> None:
    """Merge a stream of quotes into ``rollup``, tolerating duplicates and out-of-order rows.

    Without a watermark, Spark's built-in deduplication would keep every quote in state forever.
    Each bucket tracks the hours it has aggregated, so the stream itself is stateless.
    """
    process_available_batches(quotes, rollup.merge, f"{rollup.table.path}/checkpoint")
