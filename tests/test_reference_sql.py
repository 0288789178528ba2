"""Every query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from shelfwise.operators.reference_sql import available, reference_sql
from shelfwise.plans import jobs
from tests.bags import bag_difference, duck_rows

CORE = ["low_inventory", "reorder_points", "turnover_report", "kpi_summary", "stock_by_region", "dim_weather"]


def _check(spark, data_dir: str, name: str) -> None:
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(data_dir, reference_sql(name))
    assert df.columns == cols
    diff = bag_difference(got, want)
    assert not diff, "\n".join(diff)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_small(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_odd_rows(spark, data_root, name):
    """The odd tables hold NULL keys, repeated rows, case and space variants."""
    _check(spark, f"{data_root}/odd", name)
