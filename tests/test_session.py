"""Session helpers: the shared work folder."""

import os

import pytest

from vocatlas.session import LOCAL_CHECKPOINT_KEY, checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dirs = []

    def setCheckpointDir(self, path):
        self.dirs.append(path)


class _Session:
    """A stand-in with only what the helper reads, so unset settings can be tried."""

    def __init__(self, master, values=()):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_checkpoint_dir_uses_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert checkpoint_dir(spark) == configured
    stand_in = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_dir(stand_in) == "hdfs:///shared/ckpt"
    assert stand_in.sparkContext.dirs == ["hdfs:///shared/ckpt"]


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError):
        checkpoint_dir(_Session("spark://cluster:7077"))


def test_local_run_picks_one_folder_and_keeps_it():
    stand_in = _Session("local[4]")
    first = checkpoint_dir(stand_in)
    assert os.path.isdir(first) and stand_in.conf.get(LOCAL_CHECKPOINT_KEY) == first
    assert checkpoint_dir(stand_in) == first
    assert stand_in.sparkContext.dirs == [first]
