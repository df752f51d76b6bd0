"""Compare every job that has reference SQL against DuckDB on sample market data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from quotemill.cli import get_market_jobs
from tests.compare import assert_matches_sql


def get_reference_sql(job):
    """Return the constant named after the job in its sibling ``*_sql`` module, or None."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "name", [name for name, job in get_market_jobs().items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, market, name):
    job = get_market_jobs()[name]
    assert_matches_sql(job(spark, market), get_reference_sql(job), market)
