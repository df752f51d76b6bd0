"""Tests that reconcile the optimized cleaning reports with the actual pipeline stage outputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, try_divide

from quotemill.operators import gaps, reports, screen, spikes
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.resample import resample
from quotemill.session import materialize
from tests.builders import catalog, prices, collect_sorted_rows
from tests.compare import assert_same_frame
from tests.odd_market import NAMES, make_edge_case_quotes

CLEANING_CONFIG = CleaningConfig(n_hours=7, coverage=0.9)


@pytest.fixture(scope="module")
def stages(spark):
    transforms = {
        "distinct": screen.distinct_quotes,
        "liquid": screen.liquid_items,
        "covered": lambda df: screen.compute_price_metrics(
            screen.filter_covered_items(df, CLEANING_CONFIG.coverage)
        ),
        "despiked": spikes.remove_outliers,
        "filled": gaps.fill_missing,
        "resampled": lambda df: resample(
            df, catalog(spark, NAMES), CLEANING_CONFIG.n_hours
        ),
    }
    df = prices(spark, make_edge_case_quotes())
    results = {"stored": df}
    for name, transform in transforms.items():
        results[name] = df = materialize(transform(df))
    return results


def sizes(df):
    return df.agg(
        F.count("*"), count_distinct("item_id"), count_distinct("datetime")
    ).first()


def test_funnel_counts_match_stage_outputs(spark, stages):
    funnel = reports.cleaning_funnel(
        stages["stored"], catalog(spark, NAMES), CLEANING_CONFIG
    )
    expected = [
        (name, index, *sizes(df)) for index, (name, df) in enumerate(stages.items())
    ]
    assert collect_sorted_rows(funnel) == sorted(expected)
    assert len({period_count for *_, period_count in expected}) == 5


def test_imputation_report_matches_filled_panel(stages):
    observed_counts = (
        stages["covered"].groupBy("item_id").agg(F.count("*").alias("observed_rows"))
    )
    imputed_volume = F.sum(col("volume") * col("imputed").cast("int"))
    expected = (
        stages["filled"]
        .join(observed_counts, "item_id")
        .groupBy("item_id", "observed_rows")
        .agg(
            (col("observed_rows") - count_if(~col("imputed"))).alias("removed_rows"),
            count_if("imputed").alias("added_rows"),
            try_divide(imputed_volume, F.sum("volume")).alias("added_volume_share"),
        )
    )
    assert_same_frame(
        reports.imputation_report(stages["stored"], CLEANING_CONFIG), expected
    )


def test_screen_report_and_threshold_sweep_match_screen_outputs(stages):
    report = reports.item_screen_report(stages["stored"], CLEANING_CONFIG)
    expected_verdicts = dict.fromkeys(range(9), "kept") | {9: "sparse", 10: "illiquid"}
    assert dict(collect_sorted_rows(report, "item_id", "verdict")) == expected_verdicts

    (_, liquid_items, period_count), (covered_rows, covered_items, _) = sizes(
        stages["liquid"]
    ), sizes(stages["covered"])
    assert collect_sorted_rows(
        reports.screen_threshold_sweep(stages["stored"], [10**7, 10**12], [90])
    ) == [
        (10**7, 90, liquid_items, period_count, covered_items, covered_rows),
        (10**12, 90, 0, 0, 0, 0),
    ]


def test_hourly_spike_counts_sum_to_removed_rows_and_identify_market_shocks(stages):
    hourly_counts = collect_sorted_rows(
        reports.market_spike_hours(stages["covered"]), "spike_count", "datetime"
    )
    removed_count = stages["covered"].count() - stages["despiked"].count()
    assert sum(count for count, _ in hourly_counts) == removed_count
    assert {hour for _, hour in hourly_counts[-2:]} == {30, 139}
