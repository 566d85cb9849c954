"""Where intermediate tables are stored."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from incidentscope.session import checkpoint_dir


class Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, folder=None, **settings):
    conf = SimpleNamespace(get=lambda k, d=None: settings.get(k, d), set=settings.__setitem__)
    return SimpleNamespace(conf=conf, sparkContext=Context(master, folder))


def test_the_configured_folder_is_used():
    spark = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert checkpoint_dir(spark) == spark.sparkContext.folder == "hdfs:///shared"


def test_a_folder_set_on_the_context_is_kept():
    spark = session("yarn", "hdfs:///own")
    assert checkpoint_dir(spark) == spark.sparkContext.folder == "hdfs:///own"


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("yarn"))


def test_a_local_session_gets_its_own_folder():
    spark = session("local[2]")
    assert checkpoint_dir(spark) == checkpoint_dir(spark) == spark.sparkContext.folder
