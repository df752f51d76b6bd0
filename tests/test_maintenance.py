"""Tests for store compaction, legacy price merges, catalog upserts and rollups."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    rand,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from quotemill.operators import maintenance, screen
from quotemill.operators.rollup import PriceRollup
from quotemill.plans import ingestion
from quotemill.sources.store import PriceStore
from tests.builders import (
    catalog,
    epoch,
    get_file_mtimes,
    prices,
    quote,
    collect_sorted_rows,
)
from tests.failures import dying_before_publishing
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path))


def test_compaction_deduplicates_into_sorted_daily_partitions(spark, store):
    rows = [
        quote(2, 1),
        quote(1, 25, None),
        quote(1, 2),
        quote(1, 1),
        quote(2, 1),
        quote(2, 1),
    ]
    store.prices.append(prices(spark, rows))
    with dying_before_publishing("prices"):
        maintenance.compact_store(store)
    assert store.prices.read().count() == len(rows)

    compacted_df = maintenance.compact_store(store).read()
    counts = collect_sorted_rows(compacted_df, "item_id", "datetime", "copy_count")
    assert counts == [(1, 1, 1), (1, 2, 1), (1, 25, 1), (2, 1, 3)]
    first_day_file, second_day_file = sorted(compacted_df.inputFiles())
    assert (
        "utc_day=2022-01-01" in first_day_file
        and "utc_day=2022-01-02" in second_day_file
    )
    file_rows = pq.read_table(first_day_file, partitioning=None).to_pylist()
    assert [(row["item_id"], row["datetime"].hour) for row in file_rows] == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_incremental_compaction_rewrites_only_modified_partitions(
    spark, store, tmp_path
):
    store.prices.append(prices(spark, [quote(1, 0), quote(1, 24)]))
    files_before = set(maintenance.compact_store(store).read().inputFiles())
    store.prices.append(prices(spark, [quote(1, 24), quote(1, 25)]))
    compacted_df = maintenance.compact_store(store).read()
    assert collect_sorted_rows(compacted_df, "datetime", "copy_count") == [
        (0, 1),
        (24, 2),
        (25, 1),
    ]
    (unchanged_file,) = files_before & set(compacted_df.inputFiles())
    assert "utc_day=2022-01-01" in unchanged_file

    mtimes_before = get_file_mtimes(tmp_path)
    maintenance.compact_store(store)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_splits_large_partition_and_counts_hot_key_duplicates(
    spark, store, monkeypatch
):
    monkeypatch.setattr(screen, "TASK_QUOTES", 10_000, raising=False)
    keys = [(item, hour) for item in [None, *range(20)] for hour in (0, 1, 24)]
    is_hot_key = (col("item_id") == 0) & (unix_seconds("datetime") == epoch(0))
    copy_index = explode(sequence(lit(1), when(is_hot_key, 30_000).otherwise(2)))
    store.prices.append(
        prices(spark, [quote(*key) for key in keys]).withColumn("copy", copy_index)
    )
    compacted_df = maintenance.compact_store(store).read()
    counts = collect_sorted_rows(compacted_df, "item_id", "datetime", "copy_count")
    assert counts == [(*key, 30_000 if key == (0, 0) else 2) for key in keys]
    partition_dates = [
        file.split("utc_day=")[1][:10] for file in compacted_df.inputFiles()
    ]
    assert (
        partition_dates.count("2022-01-01") > 1
        and partition_dates.count("2022-01-02") == 1
    )


def test_merge_shuffles_full_store_only_once(spark, tmp_path):
    stored_df = spark.range(240 * 500, numPartitions=2).select(
        floor(col("id") / 240).alias("item_id"),
        timestamp_seconds(epoch(0) + col("id") % 240 * 3600).alias("datetime"),
        rand(1).alias("avg_high_price"),
        xxhash64("id").alias("high_price_volume"),
        when(col("id") > 0, rand(100)).alias("avg_low_price"),
        xxhash64(-col("id")).alias("low_price_volume"),
    )
    stored_df.write.parquet(f"{tmp_path}/hourly_prices.parquet")
    legacy_df = prices(spark, [quote(0, 0), quote(1, 0), quote(900, 5)])
    string_casts = {name: col(name).cast("string") for name in ("item_id", "datetime")}
    export_df = legacy_df.withColumn("row_id", col("item_id")).withColumns(string_casts)
    export_df.write.parquet(f"{tmp_path}/legacy_prices.parquet")

    def run_merge():
        ingestion.merge_legacy_prices(spark, str(tmp_path)).write.parquet(
            f"{tmp_path}/merged"
        )

    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: stored_df.repartition(2).write.parquet(f"{tmp_path}/once")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffle_bytes = measure_shuffle_bytes(spark, run_merge)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    outcomes_df = spark.read.parquet(f"{tmp_path}/merged").groupBy("outcome").count()
    assert collect_sorted_rows(outcomes_df) == [
        ("inserted", 1),
        ("kept", 240 * 500 - 1),
        ("repaired", 1),
    ]
    assert shuffle_bytes < 1.6 * baseline_bytes


def test_legacy_merge_inserts_and_repairs_without_overwriting_complete_quotes(
    spark, store
):
    store.prices.append(
        prices(spark, [quote(1, 0), quote(2, 0, 7, None), quote(3, 0, None)])
    )
    complete_rows = [
        quote(1, 0, 11),
        quote(2, 0, 13),
        quote(2, 0, 12),
        quote(4, 30, 14),
    ]
    legacy_rows = [*complete_rows, quote(3, 0, 1, None)]
    legacy_df = prices(spark, legacy_rows).withColumn(
        "row_id", col("avg_high_price").cast("long")
    )
    changes_df = maintenance.merge_legacy_prices(store.prices, legacy_df)
    assert collect_sorted_rows(changes_df) == [(2, 0, "repaired"), (4, 30, "inserted")]
    merged_rows = collect_sorted_rows(store.prices.read(), "item_id", "avg_high_price")
    assert merged_rows == [(1, 100), (2, 12), (3, None), (4, 14)]

    version = store.prices.version()
    assert maintenance.merge_legacy_prices(store.prices, legacy_df).isEmpty()
    assert store.prices.version() == version


def test_catalog_upsert_applies_values_verbatim_without_deleting_items(spark, store):
    store.catalog.overwrite(catalog(spark, {1: "Rope", 2: None, 3: "Eel", 4: "Fang"}))
    updates_df = catalog(spark, {1: "rope", 2: None, 3: None, 5: "Pike"})
    outcomes_df = maintenance.upsert_catalog(store.catalog, updates_df)
    assert collect_sorted_rows(outcomes_df) == [
        (1, "updated"),
        (2, "unchanged"),
        (3, "updated"),
        (5, "inserted"),
    ]
    names = dict(collect_sorted_rows(store.catalog.read(), "id", "name"))
    assert names == {1: "rope", 2: None, 3: None, 4: "Fang", 5: "Pike"}

    version = store.catalog.version()
    maintenance.upsert_catalog(store.catalog, updates_df)
    assert store.catalog.version() == version


def test_rollup_updates_incrementally_without_double_counting(spark, store):
    rollup = PriceRollup(spark, store.path)
    initial_rows = [quote(1, 0, 10, 1), quote(1, 0, 10, 1), quote(1, 30, None, None)]
    store.prices.append(prices(spark, initial_rows))
    rollup.follow(store.prices)
    store.prices.append(
        prices(spark, [quote(1, 0, 10, 1), quote(1, 5, 30, 2), quote(2, 6, 7, 1)])
    )
    with dying_before_publishing("prices_6h"):
        rollup.follow(store.prices)
    rollup.follow(store.prices)
    rollup.merge(store.prices.read())
    expected = [(1, 0, 20, 0, 6, 2), (1, 30, None, None, 0, 1), (2, 6, 7, 0, 2, 1)]
    assert collect_sorted_rows(rollup.read()) == expected


def test_rollup_requires_bucket_width_that_divides_24_hours(spark, store):
    with pytest.raises(ValueError, match="divide"):
        PriceRollup(spark, store.path, 7)
