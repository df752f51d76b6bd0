"""Tests for panel cleaning. The single-pass implementation must match the stepwise reference."""

import pytest
from pyspark.sql.functions import rand

from quotemill.operators.explore import standardize
from quotemill.operators.panel import CleaningConfig, clean_panel, clean_panel_stepwise
from tests.builders import catalog, prices, quote, collect_sorted_rows
from tests.compare import assert_same_frame
from tests.odd_market import NAMES, make_edge_case_quotes


@pytest.fixture(scope="module")
def stored(spark):
    return prices(spark, make_edge_case_quotes())


@pytest.mark.parametrize("n_hours", [2, 6, 24])
def test_single_pass_matches_stepwise_reference(spark, stored, n_hours):
    catalog_df = catalog(spark, NAMES)
    config = CleaningConfig(n_hours, coverage=0.9)
    cleaned_df = clean_panel(stored, catalog_df, config)
    assert {item for (item,) in collect_sorted_rows(cleaned_df, "item_id")} == {
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    }
    assert_same_frame(cleaned_df, clean_panel_stepwise(stored, catalog_df, config))


def test_preserves_volume_when_bucket_width_does_not_divide_24_hours(spark, stored):
    def sum_volume_by_item(n_hours):
        cleaned_df = clean_panel(
            stored, catalog(spark, NAMES), CleaningConfig(n_hours, coverage=0.9)
        )
        return cleaned_df.groupBy("item_id").sum("volume")

    assert_same_frame(sum_volume_by_item(7), sum_volume_by_item(6))


def test_result_is_independent_of_row_order_and_session_time_zone(spark, stored):
    catalog_df = catalog(spark, NAMES)
    config = CleaningConfig(coverage=0.9)
    expected = collect_sorted_rows(clean_panel(stored, catalog_df, config))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        shuffled_df = stored.orderBy(rand(1)).repartition(5)
        assert (
            collect_sorted_rows(clean_panel(shuffled_df, catalog_df, config))
            == expected
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_constant_fractional_price_stays_constant(spark):
    rows = [quote(1, hour, 0.1, 10**9) for hour in range(41) if hour != 7]
    rows += [quote(2, hour) for hour in range(41)]
    scaled_df = standardize(
        clean_panel(prices(spark, rows), catalog(spark, {1: "rope"}))
    )
    assert set(collect_sorted_rows(scaled_df, "price", "price_scaled")) == {(0.1, None)}


def test_panel_is_empty_without_liquid_items(spark):
    assert clean_panel(
        prices(spark, [quote(1, 0, volume=1)]), catalog(spark, NAMES)
    ).isEmpty()


def test_invalid_config_is_rejected_on_construction():
    with pytest.raises(ValueError, match="bucket width"):
        CleaningConfig(n_hours=1)
    with pytest.raises(ValueError, match="spike threshold"):
        CleaningConfig(spike_threshold=-1)
