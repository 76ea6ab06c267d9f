from types import SimpleNamespace

import pytest

from opsanalytics.session import state_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


def _session(master, conf):
    # A stand-in with only what state_root reads; no cluster is started for it.
    context = SimpleNamespace(master=master, applicationId=f"app-{master}", getConf=lambda: _Conf(conf),
                              getCheckpointDir=lambda: "set", setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context)


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        state_root(_session("yarn", {}))


def test_cluster_uses_its_checkpoint_dir():
    assert state_root(_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/state"})) == "hdfs://shared/state"
