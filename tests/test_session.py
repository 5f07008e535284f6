"""Test how the checkpoint and work directories are resolved."""

from types import SimpleNamespace

import pytest

from econpulse.session import get_checkpoint_dir, make_work_dir_path


def make_fake_session(
    master: str, conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_dir_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert make_work_dir_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_only_local_mode_falls_back_to_temp_dir():
    checkpoint_dirs = []
    assert [
        get_checkpoint_dir(make_fake_session("local[2]", {}, checkpoint_dirs))
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}, []))
