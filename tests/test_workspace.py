"""Tests for resolving the checkpoint directory, which must be shared by all executors."""

from types import SimpleNamespace

import pytest

from earlytally.workspace import get_checkpoint_dir


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession, since a real one cannot change its master or unset its checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))


def test_local_mode_reuses_fallback_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_fake_session("local[2]", {})
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == str(next(tmp_path.iterdir()))
    )
