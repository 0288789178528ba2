"""Each report returns its rows in the documented order (NULL sorts lowest)."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs

ORDERS = {
    "stock_by_product": [("total_stock", "desc")],
    "stock_by_region": [("region", "asc"), ("regional_stock", "desc")],
    "stock_by_store": [("store_id", "asc"), ("product_id", "asc"), ("date", "desc")],
    "reorder_points": [("reorder_point", "desc")],
    "low_inventory": [("inventory_level", "asc")],
    "turnover_report": [("sales_month", "asc"), ("inventory_turnover_ratio", "desc")],
    "kpi_summary": [("stockout_rate_percent", "desc")],
}


def _key(row, order):
    out = []
    for col, direction in order:
        v = row[col]
        low = (0,) if v is None else (1, v)
        out.append(low)
    return out


def _in_order(a, b, order) -> bool:
    for (col, direction), x, y in zip(order, _key(a, order), _key(b, order)):
        if x == y:
            continue
        return x < y if direction == "asc" else x > y
    return True


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_report_order(spark, data_root, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/odd").collect()
    assert rows
    order = ORDERS[name]
    assert all(_in_order(a, b, order) for a, b in zip(rows, rows[1:]))
