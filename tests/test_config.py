"""Where jobs keep their checkpoints and outputs."""

from __future__ import annotations

import types

import pytest

from feedlake import config


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def _session(master, values=()):
    calls = []
    context = types.SimpleNamespace(master=master, setCheckpointDir=calls.append)
    return types.SimpleNamespace(conf=_Conf(values), sparkContext=context), calls


def test_shared_folder_from_the_session_is_used():
    spark, calls = _session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert config.checkpoint_root(spark) == "hdfs:///shared"
    assert config.run_folder(spark, "job").startswith("hdfs:///shared/runs/job-")
    assert calls == []


def test_cluster_without_a_shared_folder_is_refused():
    spark, _ = _session("spark://cluster:7077")
    with pytest.raises(RuntimeError):
        config.checkpoint_root(spark)


def test_local_master_gets_a_folder_of_its_own():
    spark, calls = _session("local[2]")
    root = config.checkpoint_root(spark)
    assert spark.conf.get("spark.checkpoint.dir") == root
    assert calls == [root + "/rdd"]
    assert config.checkpoint_root(spark) == root


def test_real_session_uses_its_setting(spark):
    assert config.checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
