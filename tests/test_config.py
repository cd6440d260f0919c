"""Where jobs write: the session's shared folders, never a local temp folder
on a cluster."""

import pytest

from postflow.config import work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None, conf=None):
        self.master = master
        self._checkpoint = checkpoint
        self._conf = _Conf(conf or {})

    def getCheckpointDir(self):
        return self._checkpoint

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Session:
    # A stand-in with only the settings work_dir reads, made up for the test.
    def __init__(self, master, checkpoint=None, conf=None, session_conf=None):
        self.sparkContext = _Context(master, checkpoint, conf)
        self.conf = _Conf(session_conf or {})


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))


def test_cluster_uses_its_checkpoint_folder():
    assert work_dir(_Session("yarn", checkpoint="hdfs://nn/checkpoints/app")) == "hdfs://nn/checkpoints/app"
    assert work_dir(_Session("yarn", conf={"spark.checkpoint.dir": "s3a://b/cp"})) == "s3a://b/cp"


def test_explicit_work_folder_wins():
    s = _Session("yarn", checkpoint="hdfs://nn/cp", session_conf={"spark.postflow.workDir": "hdfs://nn/work"})
    assert work_dir(s) == "hdfs://nn/work"


def test_local_mode_gets_a_temporary_folder():
    s = _Session("local[2]")
    path = work_dir(s)
    assert path and s.conf.get("spark.postflow.workDir") == path
    assert s.sparkContext.getCheckpointDir().startswith(path)
