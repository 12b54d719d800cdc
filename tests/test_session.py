"""Tests for checkpoint directory resolution, using fake sessions for different cluster managers."""

import tempfile
from types import SimpleNamespace

import pytest

from hourlake.session import CHECKPOINT_DIR_KEY, new_scratch_path, get_checkpoint_dir


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(spark).startswith("hdfs:///shared/hourlake-")
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_fake_session("yarn", {}))


def test_local_mode_falls_back_to_single_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    spark = make_fake_session("local[2]", {})
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)
    assert len(list(tmp_path.iterdir())) == 1
