"""Tests for resolving checkpoint and working directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from quotemill.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir, resolve_workdir


def session(master, checkpoint_dir=None):
    spark = Mock(conf={CHECKPOINT_DIR_KEY: checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_workdir_defaults_to_unique_path_under_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert resolve_workdir(spark).startswith("hdfs:///shared/quotemill-")
    assert resolve_workdir(spark) != resolve_workdir(spark)
    assert resolve_workdir(spark, "hdfs:///store") == "hdfs:///store"


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session("yarn"))
