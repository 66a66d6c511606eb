"""Test intermediate result storage and concurrent job execution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from fraudmart.session import run_concurrently, materialize, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///scratch/")
    assert get_shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_materialize_writes_files_to_shared_folder(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    assert run_concurrently(
        spark, lambda: context.getLocalProperty("owner"), lambda: 2
    ) == ["nightly", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
