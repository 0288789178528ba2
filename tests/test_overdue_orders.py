"""The overdue-order stream gives one result, however its input is cut; rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfwise.schemas import GOODS_RECEIPTS_SCHEMA, PURCHASE_ORDERS_SCHEMA
from shelfwise.streaming import overdue_orders


def day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)


def expected(orders, receipts):
    clock = max(r[2] for r in receipts if r[2])
    want = set()
    for po, supplier, store, product, _, promised, _ in orders:
        first = min((r[2] for r in receipts if r[0] == po and r[2]), default=None)
        if promised and promised < clock and not (first and first <= promised):
            code = (supplier or "").strip().upper() or None
            want.add((po, code, store and store.strip(), product, promised, first, ((first or clock) - promised).days))
    return want


@pytest.mark.parametrize("cuts", [1, 5])
def test_result_does_not_depend_on_the_cuts(spark, tmp_path, cuts):
    rng = random.Random(9)
    orders = [
        (po, rng.choice(["V1", "v2 ", None, " "]), rng.choice([" S1", "s2", None]), "P", day(rng.choice([None, 0])), day(rng.choice([None, *range(0, 90, 5)])), 5)
        for po in range(80)
    ]
    receipts = [(rng.randrange(90), n, day(rng.choice([None, *range(80)])), 5, 0) for n in range(90)]
    receipts += receipts[:10]
    waves = [([], []) for _ in range(cuts)]
    for side, rows in enumerate((orders, receipts)):
        for row in rows:
            rng.choice(waves)[side].append(row)
    folders = [str(tmp_path / name) for name in ("orders", "receipts", "out", "checkpoint")]
    for wave in waves:
        for rows, schema, folder in zip(wave, (PURCHASE_ORDERS_SCHEMA, GOODS_RECEIPTS_SCHEMA), folders, strict=False):
            spark.createDataFrame(rows, schema).coalesce(2).write.mode("append").parquet(folder)
        # Every run stops at the end of its input, so each later one restarts from the checkpoint.
        overdue_orders.start(spark, *folders, max_files_per_trigger=1).awaitTermination()
    found = [tuple(r) for r in overdue_orders.overdue_orders(spark, folders[2]).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(orders, receipts)


def test_a_repeated_micro_batch_changes_nothing_and_deliveries_correct_earlier_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    assert overdue_orders.overdue_orders(spark, out).count() == 0

    def known(orders, receipts):
        return overdue_orders.known_orders(spark.createDataFrame(orders, PURCHASE_ORDERS_SCHEMA), spark.createDataFrame(receipts, GOODS_RECEIPTS_SCHEMA))

    def overdue():
        return sorted((r.po_id, r.first_received_on, r.days_late) for r in overdue_orders.overdue_orders(spark, out).collect())

    orders = [(po, "V1", "S", "P", day(0), day(10), 5) for po in (1, 2)]
    first = known(orders, [(3, 1, day(15), 5, 0)])
    for _ in range(2):
        overdue_orders.apply_changes(spark, first, out)
        assert overdue() == [(1, None, 5), (2, None, 5)]
    # One order turns out to have come in time, the other comes late; the clock doesn't run backwards.
    overdue_orders.apply_changes(spark, known(orders, [(1, 1, day(9), 5, 0), (2, 1, day(12), 5, 0)]), out)
    assert overdue() == [(2, day(12), 2)]
