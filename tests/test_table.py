"""Tests for versioned tables with atomic writes."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from quotemill.schemas import PRICES_SCHEMA, QUOTE_KEY
from quotemill.sources.files import Folder
from quotemill.sources.table import Table, publish
from tests.builders import get_file_mtimes, prices, quote, collect_sorted_rows
from tests.failures import dying_before_publishing


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a store" / "prices"), PRICES_SCHEMA, by_day=True
    )


def content(df):
    return collect_sorted_rows(df, "item_id", "datetime", "avg_high_price")


def test_missing_table_reads_as_empty_without_creating_files(table, tmp_path):
    assert not table.exists()
    assert table.read().schema == PRICES_SCHEMA
    assert table.read().isEmpty()
    assert not get_file_mtimes(tmp_path)


def test_appends_accumulate_and_can_be_read_by_version_or_day(spark, table):
    table.append(prices(spark, [quote(1, 0), quote(1, 24)]))
    table.append(prices(spark, [quote(2, 25)]))
    assert content(table.read()) == [(1, 0, 100), (1, 24, 100), (2, 25, 100)]
    assert content(table.written_after(1)) == [(2, 25, 100)]
    assert content(table.read({date(2022, 1, 1)})) == [(1, 0, 100)]
    assert table.read(set()).isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.append(prices(spark, [quote(1, 0), quote(1, 24), quote(2, 24)]))
    before_df = table.read()
    table.upsert(prices(spark, [quote(1, 24, 5), quote(3, 25, 6)]), QUOTE_KEY)
    assert content(table.read()) == [(1, 0, 100), (1, 24, 5), (2, 24, 100), (3, 25, 6)]
    (shared_file,) = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert "utc_day=2022-01-01" in shared_file
    assert content(before_df) == [(1, 0, 100), (1, 24, 100), (2, 24, 100)]


def test_failed_write_preserves_current_version(spark, table):
    table.append(prices(spark, [quote(1, 0)]))
    with dying_before_publishing("prices"):
        table.upsert(prices(spark, [quote(1, 0, 5)]), QUOTE_KEY)
    with pytest.raises(Exception, match="lost executor"):
        table.overwrite(
            table.read().where(raise_error("lost executor").cast("boolean"))
        )
    assert content(table.read()) == [(1, 0, 100)]
    (active_dir,) = table.version().folders
    unused_dirs = table.unused_folders()
    assert unused_dirs and not any(
        f"{table.path}/data/{active_dir}".startswith(path) for path in unused_dirs
    )


def test_external_data_is_read_in_place_and_never_modified(spark, table, tmp_path):
    source = tmp_path / "export"
    prices(spark, [quote(1, 0), quote(1, 24), quote(1, 48)]).write.parquet(str(source))
    original_mtimes = get_file_mtimes(source)
    table.adopt(str(source))
    assert content(table.read({date(2022, 1, 2)})) == [(1, 24, 100)]
    table.upsert(prices(spark, [quote(1, 24, 5)]), QUOTE_KEY)
    table.adopt(str(source))
    assert content(table.read()) == [(1, 0, 100), (1, 24, 5), (1, 48, 100)]
    assert get_file_mtimes(source) == original_mtimes


def test_append_missing_is_idempotent(spark, table):
    table.append_missing(prices(spark, [quote(1, 0)]), QUOTE_KEY)
    for _ in range(2):
        table.append_missing(prices(spark, [quote(1, 0, 5), quote(2, 0, 6)]), QUOTE_KEY)
    assert content(table.read()) == [(1, 0, 100), (2, 0, 6)]
    assert table.version().number == 2


def test_publish_overwrites_existing_rows(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    assert collect_sorted_rows(publish(spark.range(5, 6), str(tmp_path))) == [(5,)]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_folder_lists_entries_sorted_by_name(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    for name in ("b, c", "a"):
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == ["a", "b, c"]
