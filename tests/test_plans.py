"""Tests that check physical plans for scalability problems."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from quotemill.operators import screen
from quotemill.operators.hours import filter_by_hours
from quotemill.plans import cleaning, exploration, ingestion, steps
from quotemill.sources.inputs import Inputs
from quotemill.sources.store import PriceStore
from tests.builders import at, epoch, prices, quote


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables, and AQE to keep plans static."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys, as_if_large):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, market, plan_of, monkeypatch):
    """Return a function that concatenates a job's checkpoint plans and its final plan."""
    dataframe_cls = type(spark.range(0))
    checkpoint_plans = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoint_plans.append(plan_of(df)) or checkpoint(df),
    )

    def explain(job):
        final_plan = plan_of(job(spark, market))
        return "".join(checkpoint_plans) + final_plan

    return explain


@pytest.mark.parametrize(
    "job",
    [
        cleaning.load_prices,
        cleaning.fill_missing,
        cleaning.resample_sparse,
        cleaning.item_gap_runs,
        cleaning.market_spike_hours,
        exploration.price_change_histogram,
    ],
)
def test_hourly_rows_are_shuffled_once_and_stay_in_the_jvm(all_plans_of, job):
    plan = all_plans_of(job)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*?: \[(.*)\]", plan)
    assert (
        sum(
            "item_id" in columns and "name" not in columns
            for columns in exchange_inputs
        )
        == 1
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.fill_missing,
        steps.densify,
        steps.item_time_grid,
        cleaning.item_gap_runs,
    ],
)
def test_gap_detection_sorts_quotes_once(all_plans_of, job):
    sort_orders = re.findall(r"\) Sort.*\nInput.*\nArguments: (.*)", all_plans_of(job))
    assert sum("datetime" in order for order in sort_orders) == 1


@pytest.mark.parametrize(
    "job, columns",
    [
        (steps.item_row_counts, 2),
        (steps.avg_traded_value, 4),
        (steps.period_count, 4),
        (cleaning.item_gap_runs, 4),
        (cleaning.item_screen_report, 4),
        (cleaning.screen_threshold_sweep, 4),
        (exploration.approx_price_change_quantiles, 4),
    ],
)
def test_quote_scans_prune_unused_columns(all_plans_of, job, columns):
    read_schemas = re.findall("ReadSchema: struct<(item_id.*)>", all_plans_of(job))
    assert {len(schema.split(",")) for schema in read_schemas} == {columns}


def test_extra_shuffle_applies_only_to_skewed_items(spark, plan_of):
    skewed_df = spark.range(30_000).select(
        greatest(col("id") - 29_000, lit(7)).alias("item_id")
    )
    plan = plan_of(screen.distinct_quotes(skewed_df.withColumn("datetime", lit(at(0)))))
    assert len(re.findall(r"\) Exchange\n", plan)) == 2
    assert re.search(r"Condition : \(.* = 7\)\n", plan)


@pytest.mark.parametrize(
    "job", [ingestion.parse_snapshots, ingestion.parse_item_mapping]
)
def test_each_payload_is_parsed_once(spark, market, plan_of, job):
    assert plan_of(job(spark, market)).count("parseJson") == 1


def test_pending_hours_reads_only_datetime_column(spark, market, plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(ingestion.pending_hours(spark, market))
    )
    assert set(read_schemas) == {"struct<datetime:timestamp>"}


def test_hour_filter_is_pushed_down_to_payload_scan(spark, market, plan_of):
    plan = plan_of(
        filter_by_hours(Inputs(spark, market).snapshots(), map(epoch, range(50)))
    )
    assert "PushedFilters: [In(hour_epoch" in plan


def test_cluster_sampling_applies_partial_limit_before_shuffle(spark, market, plan_of):
    assert "row_number(), 7, Partial" in plan_of(
        steps.sample_per_cluster(spark, market)
    )


def test_sql_day_filter_prunes_partitions(spark, tmp_path, plan_of):
    store = PriceStore(spark, str(tmp_path))
    store.prices.append(prices(spark, [quote(1, 0), quote(1, 24)]))
    plan = plan_of(
        store.run_sql("SELECT item_id FROM prices WHERE utc_day = '2022-01-02'")
    )
    assert re.search(r"PartitionFilters: .*utc_day#\d+ = 2022-01-02", plan)
