"""Where jobs write: the shared folder from the session, never a local folder on a cluster."""

from __future__ import annotations

import pytest

from countyscope.sources import workspace


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/generated"


class _Session:
    """Stands in for a SparkSession: only the settings the workspace reads."""

    def __init__(self, master, checkpoint_dir=None):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = _Context(master)


def test_uses_the_configured_shared_folder():
    assert workspace.shared_root(_Session("yarn", "hdfs://nn/shared/ckpt/")) == "hdfs://nn/shared/ckpt"


def test_local_session_without_setting_gets_one_folder_for_all_runs():
    session = _Session("local[4]")
    first = workspace.shared_root(session)
    assert first.startswith("file:") and workspace.shared_root(session) == first
    assert workspace.new_run_dir(session, "job") != workspace.new_run_dir(session, "job")


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        workspace.shared_root(_Session("spark://master:7077"))
