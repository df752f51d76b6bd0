"""Command-line interface for running jobs.

A job's keyword arguments and cleaning config fields are exposed as command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from quotemill.operators.panel import CleaningConfig
from quotemill.plans import (
    analysis,
    cleaning,
    dashboard,
    exploration,
    forecasting,
    ingestion,
    shapes,
    steps,
    streams,
)
from quotemill.session import build_session

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "averaging_steps": "centroid updates in each iteration",
    "batch_bytes": "the size of the files that one micro-batch reads at most",
    "bins": "bins per item",
    "cluster": "the one cluster to return",
    "column": "a column of the clean panel",
    "count": "neighbors per item",
    "counts": "the cluster counts to try",
    "coverage": "the share of the market's hours that an item needs",
    "coverage_percents": "the coverage settings to try",
    "horizon": "steps that each fold forecasts",
    "item_id": "the one item to return",
    "iterations": "how often to label and average at most",
    "k": "the number of clusters",
    "lookback": "steps that the baseline averages",
    "lookbacks": "the lookbacks to try",
    "max_passes": "how often to test for spikes at most",
    "min_traded": "the mean hourly traded value that a liquid item exceeds",
    "min_train": "steps before the first fold",
    "n": "rows to return",
    "n_hours": "the width of a time bucket",
    "now": "the current time, if not the clock's; the day before it is held back",
    "origin": "the first hour of the calendar",
    "restart_after_hours": "how much later the second run takes place",
    "retrain": "whether to train the network although one is saved",
    "seed": "picks one of the repeatable draws",
    "size": "items to draw",
    "spike_threshold": "the z-score above which cleaning removes a change",
    "statement": "Spark SQL over prices, items and blacklist",
    "threshold": "the z-score above which a change is a spike",
    "thresholds": "the liquidity thresholds to try",
    "tokenizer_dir": "the folder of the vocabulary files, if not TOKENIZER_DIR",
    "update": "whether to load the pending hours",
    "width": "items per block",
    "workdir": "where tables and clean panels are kept for later jobs",
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


def get_market_jobs() -> dict[str, Job]:
    """Return all market jobs, keyed by name."""
    return discover_jobs(
        ingestion,
        cleaning,
        analysis,
        exploration,
        dashboard,
        shapes,
        forecasting,
        streams,
        steps,
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, CleaningConfig):
        for name, value in asdict(default).items():
            _add_option(
                parser,
                inspect.signature(CleaningConfig)
                .parameters[name]
                .replace(default=value),
            )
        return
    help_text = _OPTION_HELP.get(parameter.name, "")
    if default is not None:
        help_text += " (default: %(default).40s)"
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
        return
    accepted_types = get_args(parameter.annotation) or (parameter.annotation,)
    arg_type = next(
        candidate for candidate in (int, float, str) if candidate in accepted_types
    )
    nargs = "+" if isinstance(default, tuple) else None
    parser.add_argument(
        flag, type=arg_type, nargs=nargs, default=default, help=help_text
    )


def build_parser(offered: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered`` (default: all market jobs)."""
    parser = argparse.ArgumentParser(
        "quotemill", description="Jobs over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_market_jobs()).items():
        summary = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--output", help="a new folder for the result; else it is previewed"
        )
        command.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Run the job specified in ``argv`` and either write its result to Parquet or preview it."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    master = options.pop("master")
    if "rules" in inspect.signature(job).parameters:
        options["rules"] = CleaningConfig(
            *[options.pop(field.name) for field in fields(CleaningConfig)]
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()
