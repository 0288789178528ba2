"""Supplier reports on orders, deliveries and readings made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfwise.operators.suppliers import late_delivery_stockouts, supplier_performance

ORDERS = "po_id long, supplier_id string, store_id string, product_id string, ordered_on date, promised_on date, units_ordered int"
RECEIPTS = "po_id long, receipt_no int, received_on date, units_received int, units_rejected int"


def day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)


def test_performance_of_partial_late_rejected_and_missing_deliveries(spark):
    orders = [
        (1, "V1", 0, 10, 100),  # in two parts, both in time
        (2, "v1 ", 0, 10, 100),  # half of it a day late
        (3, " V1", 5, 10, 50),  # all there, but 10 units are faulty
        (4, "V1", 0, 10, 40),  # never delivered
        (5, "V1", None, 10, 10),  # twice the units, which fill no other order
        (6, "V1", 0, 31, 10),  # not due yet
        (7, "V1", 0, 10, 0),  # nothing ordered
        (8, None, 0, 10, 10),
        (9, "  ", 0, 10, 10),
        (10, "V2", 0, 30, 5),  # due on the last day that deliveries are known for
        (11, "V1", 0, None, 10),
    ]
    receipts = [
        (1, 1, 4, 60, 0),
        (1, 2, 10, 40, None),
        (1, 2, 10, 40, None),
        (2, 1, 8, 50, 0),
        (2, 2, 11, 50, 0),
        (3, 1, 9, 50, 10),
        (4, 1, None, 40, 0),
        (5, 1, 2, 20, 0),
        (8, 1, 10, 10, 0),
        (9, 1, 20, 2, 5),
        (10, 1, 30, None, 1),
    ]
    found = supplier_performance(
        spark.createDataFrame([(i, v, "S", "P", day(o), day(p), u) for i, v, o, p, u in orders], ORDERS),
        spark.createDataFrame([(i, n, day(r), u, bad) for i, n, r, u, bad in receipts], RECEIPTS),
    )
    rows = {r.supplier_id: tuple(r)[1:] for r in found.collect()}
    assert set(rows) == {"V1", "V2", None}
    # Orders 1 to 5: 1 and 5 in full and in time; 100 + 100 + 40 + 0 + 10 of 300 units; first deliveries after 4, 8 and 4 days.
    assert rows["V1"] == pytest.approx((5, 1, 40.0, 100 * 250 / 300, 16 / 3))
    assert rows["V2"] == (1, 0, 0.0, 0.0, 30.0)
    assert rows[None] == (2, 0, 50.0, 50.0, 15.0)


def test_no_orders_are_due_without_deliveries(spark):
    orders = spark.createDataFrame([(1, "V1", "S", "P", day(0), day(1), 5)], ORDERS)
    assert supplier_performance(orders, spark.createDataFrame([], RECEIPTS)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_stockouts_while_waiting_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    orders = []
    for po in range(60):
        place = rng.choice(["A", "B ", None, " "]), rng.choice(["p", " q"])
        orders.append((po, rng.choice(["V1", "v2 ", None]), *place, day(0), day(rng.choice([None, *range(30)])), 5))
    receipts = [(rng.randrange(70), n % 3, day(rng.choice([None, *range(35)])), 5, 0) for n in range(50)]
    receipts = list({r[:2]: r for r in receipts}.values())
    readings = [(s, p, r, day(d), rng.choice([None, 0, 0, 0, 3])) for s in "AB" for p in "pq" for d in range(40) for r in ("N", "E") if rng.random() < 0.6]

    place = {po: ((s or "").strip(), (p or "").strip()) for po, _, s, p, *_ in orders}
    dated = [(po, on) for po, _, on, *_ in receipts if on]
    want = set()
    for po, supplier, _, _, _, promised, _ in orders:
        store, product = place[po]
        if not (promised and store and product) or any(p == po and on <= promised for p, on in dated):
            continue
        later = [on for p, on in dated if place.get(p) == (store, product) and on > promised]
        levels = {}
        for s, p, _, on, level in readings:
            if (s, p) == (store, product) and on > promised and on < min(later, default=dt.date.max) and level is not None:
                levels.setdefault(on, []).append(level)
        if n := sum(min(found) == 0 for found in levels.values()):
            want.add((po, supplier and supplier.strip().upper(), store, product, promised, min(later, default=None), n))
    found = late_delivery_stockouts(
        spark.createDataFrame(readings * 2, "store_id string, product_id string, region string, date date, inventory_level int"),
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(receipts + receipts[:9], RECEIPTS),
    ).collect()
    assert len(found) == len(want) > 0
    assert {tuple(r) for r in found} == want
