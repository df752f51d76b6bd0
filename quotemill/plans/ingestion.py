"""Jobs that parse landed payloads, and create, update and maintain the price store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotemill.functions.clock import TimeLike, bucket_start
from quotemill.operators import hours, ingest, maintenance
from quotemill.operators.rollup import PriceRollup
from quotemill.operators.screen import attach_names
from quotemill.schemas import QUOTE_KEY
from quotemill.session import materialize, resolve_workdir
from quotemill.sources import payloads
from quotemill.sources.inputs import Inputs
from quotemill.sources.legacy import normalize_types
from quotemill.sources.store import PriceStore
from quotemill.sources.table import publish

# Daily summary of the store's contents. Pre-aggregate to one row per item and day, with a bitmask
# of hours, so that the distinct counts do not require shuffling individual quotes.
DAILY_AUDIT = """
WITH item_days AS (
    SELECT utc_day, item_id, count(*) AS row_count, bit_or(shiftleft(1, hour(datetime))) AS hours
    FROM prices
    GROUP BY utc_day, item_id
), stored AS (
    SELECT utc_day,
           sum(row_count) AS stored_rows,
           sum(bit_count(hours)) AS quote_count,
           bit_count(bit_or(hours)) AS stored_hours,
           count(*) AS item_count,
           count_if(items.id IS NULL) AS unmapped_items
    FROM item_days LEFT JOIN items ON items.id = item_days.item_id
    GROUP BY utc_day
), listed AS (
    SELECT to_date(datetime) AS utc_day, count(DISTINCT datetime) AS blacklisted_hours
    FROM blacklist
    GROUP BY to_date(datetime)
)
SELECT utc_day,
       coalesce(stored_rows, 0L) AS stored_rows,
       coalesce(quote_count, 0L) AS quote_count,
       coalesce(stored_hours, 0L) AS stored_hours,
       coalesce(item_count, 0L) AS item_count,
       coalesce(unmapped_items, 0L) AS unmapped_items,
       coalesce(blacklisted_hours, 0L) AS blacklisted_hours
FROM stored FULL JOIN listed USING (utc_day)
"""

# Extract two fields from each item's variant record (null on type mismatch) and add quote counts.
ITEM_FACTS = """
WITH members AS (
    SELECT id, name, description, record['stackable'] AS stackable, record['tradeCap'] AS cap
    FROM items
), counts AS (
    SELECT item_id AS id, count(*) AS quote_count FROM prices GROUP BY item_id
)
SELECT id, name, description,
       CASE schema_of_variant(stackable) WHEN 'BOOLEAN' THEN stackable::boolean END AS stackable,
       CASE schema_of_variant(cap) WHEN 'BIGINT' THEN cap::bigint END AS trade_cap,
       coalesce(quote_count, 0L) AS quote_count
FROM members LEFT JOIN counts USING (id)
"""


def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed snapshots into typed quotes, one per item and hour."""
    return payloads.parse_snapshots(Inputs(spark, data_dir).snapshots())


def validate_snapshots(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Return each snapshot's validation status and append rejected ones to the quarantine table."""
    snapshots = Inputs(spark, data_dir).snapshots()
    classified = materialize(
        payloads.classify_snapshots(payloads.explode_snapshot_entries(snapshots))
    )
    store = PriceStore(spark, resolve_workdir(spark, workdir))
    store.quarantine.append_missing(
        payloads.rejected_payloads(classified), ["snapshot_id"]
    )
    return classified.select(
        "snapshot_id", "datetime", "status", "entry_count", "complete_count"
    )


def parse_item_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the item mapping payloads into one row per item."""
    return payloads.parse_item_mapping(Inputs(spark, data_dir).mappings())


def missing_hours(
    spark: SparkSession,
    data_dir: str,
    now: TimeLike | None = None,
    origin: TimeLike = hours.ORIGIN,
) -> DataFrame:
    """List the expected hours that have no stored quotes, including blacklisted hours."""
    calendar = hours.hourly_calendar(spark, now, origin)
    return hours.missing_hours(calendar, Inputs(spark, data_dir).prices())


def pending_hours(
    spark: SparkSession,
    data_dir: str,
    now: TimeLike | None = None,
    origin: TimeLike = hours.ORIGIN,
) -> DataFrame:
    """List the missing hours that still need to be fetched, excluding blacklisted hours."""
    inputs = Inputs(spark, data_dir)
    calendar = hours.hourly_calendar(spark, now, origin)
    return hours.pending_hours(calendar, inputs.prices(), inputs.blacklist())


def bootstrap_store(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    origin: TimeLike = hours.ORIGIN,
) -> DataFrame:
    """Create a store from the first two hours and item mapping; return quotes with item names."""
    inputs = Inputs(spark, data_dir)
    store = PriceStore(spark, resolve_workdir(spark, workdir))
    ingest.bootstrap_store(store, inputs.snapshots(), inputs.mappings(), origin)
    prices = store.prices.read()
    return attach_names(prices, store.catalog.read()).select(*prices.columns, "name")


def build_store(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    origin: TimeLike = hours.ORIGIN,
    update: bool = True,
) -> DataFrame:
    """Open or create a store, optionally update it, and return the status of each expected hour."""
    inputs = Inputs(spark, data_dir)
    store = PriceStore(spark, resolve_workdir(spark, workdir))
    ingest.bootstrap_store(store, inputs.snapshots(), inputs.mappings(), origin)
    if update:
        ingest.incremental_update(store, inputs.snapshots(), now, origin)
    calendar = hours.hourly_calendar(spark, now, origin)
    return hours.hour_ledger(calendar, store.prices.read(), store.blacklist.read())


def store_item_records(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    statement: str = ITEM_FACTS,
) -> DataFrame:
    """Build a store and run a SQL query with access to the prices and all item record fields."""
    store_path = resolve_workdir(spark, workdir)
    build_store(spark, data_dir, store_path, now)
    return PriceStore(spark, store_path).run_sql(statement)


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    origin: TimeLike = hours.ORIGIN,
) -> DataFrame:
    """Load the pending hours into the store and return the inserted quotes."""
    inputs = Inputs(spark, data_dir)
    return ingest.incremental_update(
        inputs.as_store(workdir), inputs.snapshots(), now, origin
    )


def resume_update(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
) -> DataFrame:
    """Simulate an update interrupted halfway, resume it, and return all stored quotes."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)
    initial_prices = store.prices.read()
    maintenance.compact_store(store)
    next(ingest.backfill_pending_hours(store, inputs.snapshots(), now, writes=2), None)

    reopened_store = PriceStore(spark, store.path)
    ingest.incremental_update(reopened_store, inputs.snapshots(), now)
    return hours.mark_new_hours(reopened_store.prices.read(), initial_prices)


def blacklist_empty_hours(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
) -> DataFrame:
    """Blacklist pending hours whose responses had no valid quotes; return the full blacklist."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)
    initial_blacklist = store.blacklist.read()
    ingest.blacklist_empty_hours(store, inputs.snapshots(), now)
    return hours.mark_new_hours(store.blacklist.read().distinct(), initial_blacklist)


def normalize_legacy_prices(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Normalize the legacy export's column types and write invalid rows to a quarantine table."""
    accepted, rejected = normalize_types(Inputs(spark, data_dir).legacy_prices())
    publish(
        rejected.hint("rebalance"),
        f"{resolve_workdir(spark, workdir)}/rejected_legacy_prices",
    )
    return accepted


def merge_legacy_prices(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Backfill missing or incomplete quotes from the legacy export; return each row's outcome."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)
    maintenance.compact_store(store)
    legacy = normalize_types(inputs.legacy_prices()).accepted
    changes = maintenance.merge_legacy_prices(store.prices, legacy)
    return maintenance.with_outcome(store.prices.read(), changes)


def upsert_item_catalog(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Upsert the latest item mappings into the catalog and return each item with its outcome."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)
    records = payloads.parse_item_mapping(inputs.mappings(), store.item_records.schema)
    outcomes = maintenance.upsert_catalog(store.item_records, records)
    return (
        store.catalog.read()
        .join(outcomes, "id", "left")
        .fillna({"outcome": "retained"})
    )


def compact_store(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Deduplicate the store, partition it by day, sort by item and time, and return its quotes."""
    store = Inputs(spark, data_dir).as_store(workdir)
    compacted = maintenance.compact_store(store).read(with_day=True)
    return compacted.select(*store.prices.schema.names, "utc_day", "copy_count")


def run_sql_store_audit(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    statement: str = DAILY_AUDIT,
) -> DataFrame:
    """Run a SQL query on the prices, items and blacklist views. Defaults to the daily audit."""
    return Inputs(spark, data_dir).as_store(workdir).run_sql(statement)


def refresh_resampled_prices(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    now: TimeLike | None = None,
    n_hours: int = 6,
) -> DataFrame:
    """Update the store and merge the new quotes into the time-bucketed rollup table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.as_store(workdir)
    rollup = PriceRollup(spark, store.path, n_hours)
    rollup.follow(store.prices)
    new_quotes = ingest.incremental_update(store, inputs.snapshots(), now)
    rollup.follow(store.prices)

    bucket = bucket_start("datetime", n_hours).alias("datetime")
    new_counts = new_quotes.groupBy("item_id", bucket).count()
    outcome = (
        when(col("count").isNull(), "kept")
        .when(col("count") == col("quote_count"), "inserted")
        .otherwise("updated")
    )
    buckets = rollup.read().join(new_counts, QUOTE_KEY, "left")
    return buckets.withColumn("outcome", outcome).drop("count")
