"""Shared folder for intermediate tables."""

import os
from types import SimpleNamespace

import pytest

from deliverylens.session import checkpoint_root
from deliverylens.sources.tables import discard, materialise


def fake_session(master, conf=None, folder=None):
    context = SimpleNamespace(master=master, applicationId=f"app-{master}", folder=folder)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: conf or default))


def test_setting_and_context_folder_are_honoured():
    assert checkpoint_root(fake_session("yarn", conf="hdfs://x/shared")) == "hdfs://x/shared"
    assert checkpoint_root(fake_session("yarn", folder="hdfs://x/own")) == "hdfs://x/own"


def test_a_cluster_without_a_shared_folder_is_refused():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(fake_session(master))
    assert os.path.isdir(checkpoint_root(fake_session("local[4]")))


def test_materialised_table_is_reread_and_removed(spark):
    df, path = materialise(spark.range(5), "numbers")
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3, 4]
    discard(spark, path)
    assert not os.path.exists(path)
