"""Price store maintenance: compaction, legacy data merges and catalog upserts."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.functions.clock import DAY_HOURS, bucket_number
from quotemill.operators import screen
from quotemill.schemas import LONG, QUOTE_KEY, QUOTE_MEASURES
from quotemill.session import materialize
from quotemill.sources.payloads import drop_incomplete_quotes, is_complete
from quotemill.sources.store import PriceStore
from quotemill.sources.table import Table, collect_distinct_days, build_hour_filter

_DAY_PARTITIONS_SCHEMA = schemas.record(
    day=LONG, start=LONG, lanes=LONG, lane_rows=LONG
)


def _partition_by_day(df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Repartition ``df`` by a new ``task`` column, balanced using daily counts from ``quotes_df``.

    A small day stays in one partition and produces one file. A large day is hash-bucketed by item.
    """
    spark = df.sparkSession
    day = bucket_number("datetime", DAY_HOURS)
    day_layouts, total_rows = [], 0
    for day_number, row_count in quotes_df.groupBy(day).count().collect():
        num_buckets = math.ceil(row_count / screen.TASK_QUOTES)
        day_layouts.append(
            (day_number, total_rows, num_buckets, row_count // num_buckets)
        )
        total_rows += row_count
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_rows / screen.TASK_QUOTES),
    )
    row_offset = col("start") + pmod(xxhash64("item_id"), "lanes") * col("lane_rows")
    partition_id = (
        floor(row_offset * num_partitions / max(1, total_rows))
        .cast("int")
        .alias("task")
    )
    layout_df = broadcast(create_local_df(spark, _DAY_PARTITIONS_SCHEMA, day_layouts))
    assigned_df = df.join(layout_df, day.eqNullSafe(col("day"))).select(
        *df.columns, partition_id
    )
    return assigned_df.repartitionById(num_partitions, "task")


def _deduplicate_with_counts(quotes_df: DataFrame) -> DataFrame:
    """Deduplicate quotes and add ``copy_count``, leaving the result partitioned for writing.

    Skewed items are pre-aggregated map-side, so no single task receives all of their duplicates.
    """
    counted_df = quotes_df.withColumn("count", lit(1))
    if (is_skewed := screen.estimate_load(quotes_df).heavy) is not None:
        non_skewed_df = counted_df.where(~is_skewed.eqNullSafe(True))
        counted_df = non_skewed_df.union(
            quotes_df.where(is_skewed).groupBy(quotes_df.columns).count()
        )
    grouped = _partition_by_day(counted_df, quotes_df).groupBy(
        "task", *quotes_df.columns
    )
    return grouped.agg(F.sum("count").alias("copy_count")).drop("task")


def compact_store(store: PriceStore) -> Table:
    """Deduplicate quotes and blacklisted hours, writing quotes by day, sorted by item and time.

    After the first run, only days modified since the last compaction are rewritten. The new files
    record in ``copy_count`` how many times each quote appeared in the old ones. Returns the price
    table with that column in its schema.
    """
    prices = store.prices
    version = store.prices.version()
    compacted = replace(
        prices, schema=schemas.record(prices.schema, copy_count=schemas.LONG)
    )
    writer = replace(compacted, rebalance=False)
    if not version.progress:
        writer.overwrite(
            _deduplicate_with_counts(prices.read()), progress=version.number + 1
        )
    elif days := collect_distinct_days(prices.written_after(version.progress)):
        writer.replace_days(
            _deduplicate_with_counts(prices.read(days)),
            days,
            progress=version.number + 1,
        )

    blacklist_version = store.blacklist.version()
    if blacklist_version.progress < blacklist_version.number:
        store.blacklist.overwrite(
            store.blacklist.read().distinct(), progress=blacklist_version.number + 1
        )
    return compacted


def merge_legacy_prices(prices: Table, legacy_df: DataFrame) -> DataFrame:
    """Upsert complete quotes from ``legacy_df`` where the stored quote is missing or incomplete.

    Complete stored quotes take precedence, and legacy rows are deduplicated by lowest ``row_id``.
    Only the affected days are rewritten. Returns the changed keys with their ``outcome``.
    """
    source_df = materialize(
        drop_incomplete_quotes(legacy_df)
        .groupBy(QUOTE_KEY)
        .agg(*[min_by(measure, "row_id").alias(measure) for measure in QUOTE_MEASURES])
    )
    existing_df = (
        prices.read(collect_distinct_days(source_df))
        .where(build_hour_filter(source_df))
        .join(source_df, QUOTE_KEY, "left_semi")
        .groupBy(QUOTE_KEY)
        .agg(bool_and(is_complete()).alias("complete"))
    )
    complete = col("complete")
    changes_df = materialize(
        source_df.join(existing_df, QUOTE_KEY, "left")
        .withColumn(
            "outcome", when(complete.isNull(), "inserted").when(~complete, "repaired")
        )
        .where(col("outcome").isNotNull())
    )
    prices.upsert(changes_df, QUOTE_KEY)
    return changes_df.select(*QUOTE_KEY, "outcome")


def with_outcome(quotes_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add each quote's merge ``outcome`` from ``changes_df``, defaulting to 'kept'."""
    in_changed_hours = build_hour_filter(changes_df)
    joined_df = quotes_df.where(in_changed_hours).join(changes_df, QUOTE_KEY, "left")
    combined_df = joined_df.unionByName(
        quotes_df.where(~in_changed_hours), allowMissingColumns=True
    )
    return combined_df.fillna({"outcome": "kept"})


def upsert_catalog(catalog: Table, items_df: DataFrame) -> DataFrame:
    """Upsert ``items_df`` into the catalog by ``id``, leaving other rows unchanged.

    Returns each ``id`` in ``items_df`` with an ``outcome`` based on its name and description:
    'inserted', 'updated' or 'unchanged'.
    """
    new_details = struct("name", "description")
    old_details = col("before")
    outcome = (
        when(old_details.isNull(), "inserted")
        .when(old_details == new_details, "unchanged")
        .otherwise("updated")
    )
    row_json = to_json(struct(*catalog.schema.names))
    existing_df = catalog.read().select(
        "id", new_details.alias("before"), row_json.alias("whole")
    )
    comparison_cols = outcome.alias("outcome"), row_json.eqNullSafe(col("whole")).alias(
        "same"
    )
    compared_df = materialize(
        items_df.join(existing_df, "id", "left").select(
            *items_df.columns, *comparison_cols
        )
    )
    catalog.upsert(compared_df.where(~col("same")), ["id"])
    return compared_df.select("id", "outcome")
