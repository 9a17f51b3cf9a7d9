"""The checkpoint folder comes from the session; only a local session may fall
back to a temporary folder."""

import pytest

from tensio.session import checkpoint_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    # stands in for a SparkContext of the given master (no cluster is started)
    def __init__(self, master, configured=None):
        self.master = master
        self.configured = configured
        self.set_to = None

    def getCheckpointDir(self):
        return self.set_to

    def getConf(self):
        return _Conf(self.configured)

    def setCheckpointDir(self, path):
        self.set_to = path


class _Session:
    def __init__(self, sc):
        self.sparkContext = sc


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session(_Context("spark://cluster:7077")))


def test_configured_folder_is_used_as_is():
    sc = _Context("yarn", configured="hdfs://shared/checkpoints")
    assert checkpoint_dir(_Session(sc)) == "hdfs://shared/checkpoints"
    assert sc.set_to == "hdfs://shared/checkpoints"


def test_local_session_without_setting_gets_a_fresh_folder():
    sc = _Context("local[2]")
    path = checkpoint_dir(_Session(sc))
    assert path and sc.set_to == path


def test_every_call_returns_the_same_folder(spark):
    assert checkpoint_dir(spark) == checkpoint_dir(spark)
