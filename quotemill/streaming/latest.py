"""Maintain a table of the latest quote per item from a stream of snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, max_by, struct

from quotemill import schemas
from quotemill.operators.screen import compute_price_metrics
from quotemill.sources.payloads import drop_incomplete_quotes, explode_snapshot_entries
from quotemill.sources.table import Table
from quotemill.streaming.landing import process_available_batches


class LatestQuoteTable:
    """Latest quote per item. Streaming state is bounded to one row per item."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.checkpoint = f"{base_dir}/checkpoint"
        self.board = Table(spark, f"{base_dir}/board", schemas.PRICES_SCHEMA)

    def run(self, snapshots: DataFrame) -> None:
        """Upsert the earliest fetch of each item's latest hour, regardless of arrival order."""
        precedence = struct("datetime", bitwise_not("snapshot_id").alias("earliness"))
        quote = struct("datetime", *schemas.QUOTE_MEASURES)
        latest_quotes = (
            drop_incomplete_quotes(explode_snapshot_entries(snapshots))
            .groupBy("item_id")
            .agg(max_by(quote, precedence).alias("quote"))
            .select("item_id", "quote.*")
        )
        process_available_batches(
            latest_quotes,
            lambda batch_df: self.board.upsert(batch_df, ["item_id"]),
            self.checkpoint,
        )

    def read(self) -> DataFrame:
        """Return the hour, price, margin and volume of each item's latest complete quote."""
        return compute_price_metrics(self.board.read())
