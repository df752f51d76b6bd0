"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from quotemill import cli
from tests.builders import collect_sorted_rows


def test_job_parameters_are_exposed_as_typed_options():
    def parse(command):
        return cli.build_parser().parse_args(command.split())

    assert parse("preprocess_panel in --n-hours 12").n_hours == 12
    assert parse("preprocess_panel in --min-traded 1e6").min_traded == 1e6
    assert parse("price_band in --item-id 7").item_id == 7
    assert parse("cluster_count_sweep in --counts 2 4").counts == [2, 4]
    assert parse("build_store in --no-update").update is False
    assert parse("build_store in --now 2023-01-01T08:00").now == "2023-01-01T08:00"


def test_cleaning_config_is_exposed_as_options(spark, market, tmp_path):
    output_dir = f"{tmp_path}/out"
    cli.main(["standardize_prices", market, "--n-hours", "24", "--output", output_dir])
    assert {
        hour % 24
        for (hour,) in collect_sorted_rows(spark.read.parquet(output_dir), "datetime")
    } == {0}


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.get_market_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_writes_output_and_fails_if_path_exists(spark, market, tmp_path):
    statement = "SELECT count(*) > 0 AS filled FROM prices"
    argv = [
        "run_sql_store_audit",
        market,
        "--statement",
        statement,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(argv)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(True,)]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
