"""Published tables need a folder that all executors share; its name doesn't matter."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelfwise.plans import warehouse
from shelfwise.sources import committed


def test_a_cluster_may_share_the_default_warehouse_folder():
    cluster = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/shared/spark-warehouse"}, sparkContext=SimpleNamespace(master="spark://head:7077")
    )
    assert warehouse.warehouse_root(cluster, "/data/feed").startswith("file:/shared/spark-warehouse/shelfwise/")


def test_a_commit_that_cannot_be_found_again_is_an_error(spark, tmp_path, monkeypatch):
    # As if executors had written the row to a disk of their own.
    monkeypatch.setattr(committed, "_read_or_none", lambda *_: None)
    with pytest.raises(RuntimeError, match="shared by all executors"):
        committed.commit(spark, str(tmp_path / "table"), committed.fresh_token())
