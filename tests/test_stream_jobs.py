"""Tests for the streaming jobs with one file per micro-batch."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.cli import get_market_jobs
from quotemill.plans import streams_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def scattered(data_root, tmp_path_factory):
    """Copy the smallest dataset, randomly splitting each streaming source into three files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name in ("item_catalog", "hour_blacklist"):
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", data_dir)
    for name in ("hourly_prices", "snapshot_payloads"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        (data_dir / f"{name}.parquet").mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        for file_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(
                table.take(row_indices),
                data_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name in get_market_jobs() if name.startswith("stream_")]
)
def test_stream_job_is_idempotent_and_independent_of_batching(
    spark, data_root, scattered, tmp_path, name
):
    result = get_market_jobs()[name](spark, scattered, str(tmp_path), batch_bytes=1)
    assert_matches_sql(
        result, getattr(streams_sql, name.upper()), str(data_root / "sf0.001")
    )
    commit_files = list(tmp_path.rglob("commits/[0-9]*"))
    data_files = set(tmp_path.rglob("*.parquet"))
    assert len(commit_files) > 1

    get_market_jobs()[name](spark, scattered, str(tmp_path), batch_bytes=1)
    assert set(tmp_path.rglob("*.parquet")) == data_files
