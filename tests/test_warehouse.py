"""Landing and silver jobs: reruns, restarts and incremental runs give the same tables."""

from __future__ import annotations

import pytest

from shelfwise.operators import normalize
from shelfwise.operators.readings import usable_readings
from shelfwise.plans import jobs, warehouse
from shelfwise.sources import tables
from tests.bags import bag_difference


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def sources(spark, data_root):
    d = f"{data_root}/odd"
    return tables.stock_feed(spark, d), tables.feed_lines(spark, d), tables.feed_batches(spark, d)


def _silver_tables(spark, silver_dir):
    out = {}
    for name in ["stores", "products", "weather"]:
        out[name] = _rows(warehouse.read_silver(spark, silver_dir, name))
    for name, (id_col, _) in warehouse.FACTS.items():
        df = warehouse.read_silver(spark, silver_dir, name)
        ids = sorted(r[0] for r in df.select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1)), f"{name} ids are not dense"
        out[name] = _rows(df.drop(id_col))
    return out


def test_incremental_runs_equal_a_full_reload(spark, sources, tmp_path):
    feed, _, _ = sources
    full_dir, inc_dir = str(tmp_path / "full"), str(tmp_path / "inc")
    counts = _rows(warehouse.silver_load(spark, feed, full_dir))
    warehouse.incremental_silver_merge(spark, feed, inc_dir, max_batches=3000)
    warehouse.incremental_silver_merge(spark, feed, inc_dir, max_batches=4000)
    warehouse.incremental_silver_merge(spark, feed, inc_dir)
    again = _rows(warehouse.incremental_silver_merge(spark, feed, inc_dir))
    assert not bag_difference(counts, again)
    full, inc = _silver_tables(spark, full_dir), _silver_tables(spark, inc_dir)
    for name in full:
        assert not bag_difference(full[name], inc[name]), name
    readings = usable_readings(feed)
    assert not bag_difference(full["products"], _rows(normalize.dim_products(readings)))
    assert not bag_difference(full["weather"], _rows(normalize.dim_weather(readings)))
    n = readings.count()
    assert dict(counts)["inventory"] == n == dict(counts)["forecasts"]
    quarantined = warehouse.read_silver(spark, full_dir, "quarantine").count()
    assert quarantined + n == feed.count()


def test_silver_reload_is_rerunnable(spark, sources, tmp_path):
    feed, _, _ = sources
    silver = str(tmp_path / "silver")
    first = _rows(warehouse.silver_load(spark, feed, silver))
    second = _rows(warehouse.silver_load(spark, feed, silver))
    assert first == second


def test_folder_jobs_use_a_per_source_warehouse(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = _rows(jobs.bronze_load(spark, d))
    assert not bag_difference(first, _rows(jobs.bronze_load(spark, d)))
