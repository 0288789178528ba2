"""Physical plans of the reports: no Python in the hot path, no Cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs

REPORTS = [
    "stock_by_product",
    "stock_by_region",
    "stock_by_store",
    "reorder_points",
    "low_inventory",
    "turnover_report",
    "kpi_summary",
    "latest_inventory",
    "dim_products",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan, f"{forbidden} in plan of {name}"
    assert "PushedFilters: [IsNotNull(date), IsNotNull(region)" in plan


def test_kpi_scans_inventory_once(spark, data_root):
    plan = _plan(jobs.kpi_summary(spark, f"{data_root}/sf0.001"))
    # All KPI measures come from one scan of the stock levels; the product
    # dimension's own scan does not read them.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("inventory_level" in line for line in scans) == 1


def test_latest_reading_uses_a_partial_group_limit(spark, data_root):
    plan = _plan(jobs.latest_inventory(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan
