"""Tests for session configuration, the shared directory and serialisation of executor code."""

import subprocess
import sys
import threading
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from barwright import session
from barwright.operators.swings import Zigzag


def make_fake_session(master, settings):
    """Return a stub session with no checkpoint directory and a list of the paths passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_checkpoints_and_scratch_paths_use_configured_dir():
    cluster_session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    paths = {session.scratch_path(cluster_session, "work") for _ in range(2)}
    assert [path.rpartition("/")[0] for path in paths] == ["hdfs:///shared"] * 2
    assert set(checkpoint_dirs) == {"hdfs:///shared/"}


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(session.get_shared_dir(make_fake_session("local[2]", {})[0])).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="all executors can reach"):
        session.get_shared_dir(make_fake_session("yarn", {})[0])


def test_overridden_settings_are_restored_after_exception(spark):
    with pytest.raises(InterruptedError), session.overridden(
        spark, {session.BLOCK_BARS.name: 3}
    ):
        raise InterruptedError(session.BLOCK_BARS.of(spark))
    assert session.BLOCK_BARS.of(spark) == session.BLOCK_BARS.default


def test_steps_run_concurrently_and_inherit_job_tags(spark):
    barrier = threading.Barrier(2, timeout=60)

    def get_job_tags():
        barrier.wait()
        return set(spark.sparkContext.getJobTags())

    spark.sparkContext.addJobTag("nightly")
    try:
        assert (
            session.run_concurrently(spark, get_job_tags, get_job_tags)
            == [{"nightly"}] * 2
        )
    finally:
        spark.sparkContext.removeJobTag("nightly")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_pickled_kernels_run_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['barwright'] = None; assert pickle.load(sys.stdin.buffer)([]) == []"
    pickled_kernel = cloudpickle.dumps(Zigzag(1, 50).entering_states)
    assert (
        subprocess.run(
            [sys.executable, "-c", script],
            input=pickled_kernel,
            cwd=tmp_path,
            check=False,
        ).returncode
        == 0
    )
