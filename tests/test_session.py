"""Where checkpoints and job tables go."""

from __future__ import annotations

import pytest

from lineflow.session import checkpoint_root, run_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in exposing only what the work-folder logic reads."""

    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session({"spark.master": "spark://head:7077"}))


def test_configured_checkpoint_dir_is_used():
    session = _Session({"spark.master": "yarn", "spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert checkpoint_root(session) == "hdfs://nn/shared/ck"
    assert session.sparkContext.folder == "hdfs://nn/shared/ck/"
    first, second = run_dir(session, "job"), run_dir(session, "job")
    assert first.startswith("hdfs://nn/shared/ck/lineflow/job-") and first != second


def test_local_session_gets_a_folder(spark):
    assert checkpoint_root(spark)
