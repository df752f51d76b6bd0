"""Tests for the tables jobs write to their working directory and for idempotent reruns."""

import pytest

from quotemill.plans import cleaning, dashboard, exploration, forecasting, ingestion
from quotemill.sources.inputs import Inputs
from tests.builders import get_file_mtimes, collect_sorted_rows
from tests.compare import assert_same_frame, assert_same_table


@pytest.fixture(scope="module")
def market(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def written(spark, tmp_path):
    """Return a reader for working directory tables that have been written exactly once."""
    return lambda table_name: spark.read.parquet(f"{tmp_path}/{table_name}/data").drop(
        "write"
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.build_store,
        ingestion.validate_snapshots,
        cleaning.update_and_preprocess,
    ],
)
def test_rerun_returns_same_result_and_writes_nothing(spark, market, tmp_path, job):
    first_result = job(spark, market, str(tmp_path)).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_table(job(spark, market, str(tmp_path)).toArrow(), first_result)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "job",
    [
        ingestion.blacklist_empty_hours,
        ingestion.upsert_item_catalog,
        ingestion.refresh_resampled_prices,
        forecasting.forecast_next_steps,
    ],
)
def test_rerun_leaves_values_unchanged(spark, market, tmp_path, job):
    first_result = job(spark, market, str(tmp_path)).drop("is_new", "outcome").toArrow()
    assert_same_table(
        job(spark, market, str(tmp_path)).drop("is_new", "outcome").toArrow(),
        first_result,
    )


def test_update_can_be_disabled(spark, market):
    ledger_df = ingestion.build_store(spark, market, update=False)
    assert set(
        collect_sorted_rows(ledger_df.where("status != 'pending'"), "datetime")
    ) <= {(0,), (1,)}
    unchanged_df = cleaning.update_and_preprocess(spark, market, update=False)
    assert_same_frame(unchanged_df, cleaning.preprocess_panel(spark, market))


def test_downstream_jobs_can_read_updated_store(spark, market, tmp_path):
    store_path = str(tmp_path)
    updated_df = cleaning.update_and_preprocess(spark, market, store_path)
    assert_same_frame(cleaning.preprocess_panel(spark, store_path), updated_df)
    pending_before, pending_after = (
        ingestion.pending_hours(spark, path).count() for path in (market, store_path)
    )
    assert pending_after < pending_before


def test_rejected_rows_are_quarantined(spark, market, tmp_path, written):
    inputs = Inputs(spark, market)
    work_dir = str(tmp_path)
    validation_df = ingestion.validate_snapshots(spark, market, work_dir)
    failed_df = validation_df.where("status NOT IN ('ok', 'empty')")
    columns = "snapshot_id", "status"
    assert collect_sorted_rows(
        written("rejected_payloads"), *columns
    ) == collect_sorted_rows(failed_df, *columns)

    accepted_df = ingestion.normalize_legacy_prices(spark, market, work_dir).select(
        "row_id"
    )
    combined_df = accepted_df.union(written("rejected_legacy_prices").select("row_id"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        inputs.legacy_prices(), "row_id"
    )

    dashboard.filter_time_series(spark, market, work_dir)
    reversed_dates_df = inputs.slice_requests().where("start_date > end_date")
    assert collect_sorted_rows(written("rejected_requests")) == collect_sorted_rows(
        reversed_dates_df
    )


def test_outliers_and_remaining_rows_reconstruct_panel(
    spark, market, tmp_path, written
):
    outliers_df = cleaning.remove_outliers_in_rounds(spark, market, str(tmp_path))
    columns = ["item_id", "name", "datetime", "price"]
    combined_df = outliers_df.select(columns).union(
        written("despiked_panel").select(columns)
    )
    assert_same_frame(combined_df, cleaning.load_prices(spark, market).select(columns))


def test_matrix_header_maps_each_position_to_its_item(spark, market, tmp_path, written):
    matrix_df = exploration.pivot_wide(spark, market, str(tmp_path))
    cells_df = matrix_df.selectExpr(
        "datetime", "posexplode(prices_scaled) AS (position, price_scaled)"
    )
    scaled_df = exploration.standardize_prices(spark, market).drop("price")
    joined_df = cells_df.join(written("matrix_header"), "position")
    assert_same_frame(joined_df.select(scaled_df.columns), scaled_df)
