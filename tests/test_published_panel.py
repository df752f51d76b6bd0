"""Tests for publishing and reusing cleaned panels."""

import pytest

from quotemill.operators import published
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.published import get_or_build_panel
from quotemill.plans import analysis, dashboard, forecasting, shapes
from quotemill.sources.inputs import Inputs
from tests.builders import catalog, prices, quote, collect_sorted_rows
from tests.compare import assert_same_frame
from tests.failures import dying_before_publishing


@pytest.fixture
def inputs(spark, tmp_path):
    prices_df = prices(spark, [quote(1, 0, 20), quote(1, 6, 40)])
    prices_df.write.parquet(f"{tmp_path}/hourly_prices.parquet")
    catalog(spark, {1: "rope"}).write.parquet(f"{tmp_path}/item_catalog.parquet")
    return Inputs(spark, str(tmp_path))


def test_panel_is_rebuilt_when_config_or_source_tables_change(spark, inputs, tmp_path):
    def load_panel(**overrides):
        panel, _, was_built = get_or_build_panel(
            inputs, f"{tmp_path}/work", CleaningConfig(**overrides)
        )
        return was_built, collect_sorted_rows(panel, "name", "datetime", "price")

    assert load_panel(n_hours=12) == (True, [("rope", 0, 30)])
    assert load_panel(n_hours=12, min_traded=1e7) == (False, [("rope", 0, 30)])
    assert load_panel(n_hours=12, min_traded=1e9) == (True, [])

    prices(spark, [quote(1, 7, 60)]).write.mode("append").parquet(
        inputs.path("hourly_prices")
    )
    assert load_panel(n_hours=12) == (True, [("rope", 0, 40)])
    inputs.as_store(f"{tmp_path}/work").catalog.overwrite(catalog(spark, {1: "cord"}))
    assert load_panel(n_hours=12) == (True, [("cord", 0, 40)])


def test_partially_written_panel_is_rebuilt(inputs, tmp_path):
    with dying_before_publishing("items"):
        get_or_build_panel(inputs, f"{tmp_path}/work")
    _, items, was_built = get_or_build_panel(inputs, f"{tmp_path}/work")
    assert was_built and collect_sorted_rows(items) == [(1, "rope")]


def test_standalone_jobs_match_analysis_without_reading_quotes(
    spark, data_root, tmp_path
):
    market = str(data_root / "sf0.001")
    job_kwargs = {"workdir": str(tmp_path), "rules": analysis.STUDY}
    result = analysis.analyze_published_panel(spark, market, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(Inputs, "prices")
        patch.delattr(published, "clean_panel")
        labels = shapes.dtw_kmeans_warm_start(spark, market, **job_kwargs)
        scores = forecasting.backtest_mape_by_item(spark, market, **job_kwargs).drop(
            "max_error"
        )
        forecasts = forecasting.forecast_next_steps(spark, market, **job_kwargs).where(
            "step = 0"
        )
        assert not dashboard.serve_charts(spark, market, **job_kwargs).isEmpty()

    assert_same_frame(
        result.where("cluster IS NOT NULL").select(labels.columns), labels
    )
    assert_same_frame(result.select(scores.columns), scores)
    actual = result.select("item_id", "next_datetime", "next_price")
    assert_same_frame(
        actual,
        forecasts.select("item_id", "datetime", "predicted").toDF(*actual.columns),
    )
    assert spark.read.parquet(f"{tmp_path}/mape_by_step/data").count() == 7
    sizes = spark.read.parquet(f"{tmp_path}/cluster_sizes/data")
    assert sum(row.item_count for row in sizes.collect()) == labels.count()
