"""Demand shifts, orders within a budget and closed months, on series and records made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.level_shifts import demand_level_shifts, level_shifts
from shelfwise.operators.purchasing import orders_within_budget
from shelfwise.operators.sales_close import monthly_sales_postings
from shelfwise.operators.substitution import stockout_substitution
from shelfwise.plans import jobs, publishing
from shelfwise.schemas import STOCK_FEED_SCHEMA
from shelfwise.sources import tables

FIRST = dt.date(2024, 1, 1)


def cheapest_split(units, shortest, penalty):
    """Try every split."""
    y, n = np.log1p(units), len(units)
    per_cut = penalty * (np.diff(y) ** 2).sum() / (2 * (n - 1)) * log(n)
    splits = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= shortest for a, b in itertools.pairwise(ends)):
                cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(ends))
                splits.append((cost + k * per_cut, k, cuts))
    least = min(splits)[0]
    return list(min(s[1:] for s in splits if s[0] <= least * (1 + 1e-9) + 1e-12)[1])


@pytest.mark.parametrize("seed", range(30))
def test_shifts_are_those_of_the_cheapest_split(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.choice([0, 2, 9, 40], 5), rng.integers(1, 7, 5))
    units = rng.poisson(levels) if seed % 3 else levels
    assert level_shifts(units, 3, 1.0) == cheapest_split(units, 3, 1.0)


def test_equally_cheap_splits_go_to_the_earliest_cut():
    assert level_shifts(np.array([0, 0, 0, 5, 0, 0, 0]), 3, 0.0) == cheapest_split([0, 0, 0, 5, 0, 0, 0], 3, 0.0) == [3]


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    rng = random.Random(5)
    rows = []
    for n in range(120):
        rows += [("moved", n, 10 + rng.randrange(4) + 30 * (n >= 70)), ("steady", n, 10 + rng.randrange(4)), ("constant", n, 7)]
        rows += [("returns", n, -5)]
    rows += [("moved", 200, None), ("short", 0, 4)]
    sales = spark.createDataFrame([("S", "N", p, FIRST + dt.timedelta(n), u) for p, n, u in rows], "store_id string, region string, product_id string, date date, units_sold int")
    (shift,) = demand_level_shifts(sales).collect()
    moved = [u for p, _, u in rows if p == "moved"]
    assert (shift.product_id, shift.shift_date) == ("moved", FIRST + dt.timedelta(70))
    assert (shift.level_before, shift.level_after) == pytest.approx((sum(moved[:70]) / 70, sum(moved[70:120]) / 50))


def placed_one_by_one(wanted, budget):
    out = {}
    for store, region, product, cover, units, price in sorted(wanted, key=lambda w: (w[3] is None, w[3] or 0, w[2], w[1], w[0])):
        payable = min(units, floor(budget / price))
        if payable:
            out[store, region, product] = payable
        budget -= payable * price
        if payable < units:
            break
    return out


@pytest.mark.parametrize("seed", range(3))
def test_orders_equal_a_greedy_loop_and_grow_with_the_budget(spark, seed):
    rng = random.Random(seed)
    wanted = [
        (f"S{n % 9}", "N", f"P{n // 9}", rng.choice([None, 0.0, 0.5, 1.25, 3.0]), rng.randrange(1, 40), Decimal(rng.randrange(1, 5000)) / 100)
        for n in range(80)
    ]
    frame = spark.createDataFrame(wanted, "store_id string, region string, product_id string, days_of_cover double, units long, unit_price decimal(10,2)")
    whole = sum(w[4] * w[5] for w in wanted)
    before = {}
    for budget in (Decimal("0.00"), Decimal("99.99"), None, whole):
        rows = orders_within_budget(frame, budget).collect()
        limit = budget if budget is not None else Decimal(floor(whole * 50)) / 100
        found = {tuple(r)[:3]: r.units for r in rows}
        assert found == placed_one_by_one(wanted, limit)
        assert sum(r.cost for r in rows) <= limit
        assert all(found.get(series, 0) >= units for series, units in before.items())
        before = found


def test_replenishment_covers_every_shortage_once(spark, data_root, tmp_path):
    readings = jobs.readings(spark, f"{data_root}/sf0.001")
    first = publishing.replenishment_run(spark, readings, str(tmp_path), Decimal(10**9)).collect()
    again = publishing.replenishment_run(spark, readings, str(tmp_path), Decimal(10**9)).collect()
    assert sorted(first) == sorted(again) and first
    assert publishing.read_plan(spark, str(tmp_path), "orders").count() == len(first)
    moved = publishing.read_plan(spark, str(tmp_path), "transfers").agg(F.sum("units")).first()[0] or 0
    needs, _ = publishing.transfers.needs_and_spares(readings)
    # Products without a price can't be ordered.
    assert sum(r.units for r in first) <= needs.agg(F.sum("units")).first()[0] - moved


def test_closed_months_never_change(spark, data_root, tmp_path):
    feed = tables.stock_feed(spark, f"{data_root}/sf0.001")
    closed = {}
    for until in ("2023-04-03", "2023-04-20", "2023-04-21", "2023-09-06", "2025-01-01"):
        arrived = feed.where(F.col("received_at") < F.lit(until).cast("timestamp_ntz"))
        postings = {tuple(r)[:4]: tuple(r)[4:] for r in publishing.publish_sales_close(spark, arrived, str(tmp_path)).collect()}
        assert closed.items() <= postings.items()
        first_open = arrived.select(F.date_format(F.date_sub(F.max("received_at").cast("date"), 5), "yyyy-MM")).first()[0]
        closed = {key: row for key, row in postings.items() if key[3] < first_open}
        assert {key for key in postings if key[3] in {k[3] for k in closed}} == set(closed)
    assert postings == {tuple(r)[:4]: tuple(r)[4:] for r in monthly_sales_postings(feed).collect()}


def record(product, store, day, stock, units, category="C"):
    values = dict(date=FIRST + dt.timedelta(day), store_id=store, product_id=product, category=category, region="N", inventory_level=stock, units_sold=units)
    return tuple(values.get(name) for name in STOCK_FEED_SCHEMA.fieldNames())


def test_a_substitute_gains_and_a_shared_peak_does_not(spark):
    rows = []
    for day in range(10):
        peak = 3 if day == 4 else 1
        for store in ("S1", "S2", "S3"):
            out = store == "S1" and day in (4, 7)
            rows += [record("A", store, day, 0 if out else 9, 5), record("B", store, day, 9, 10 * peak * (2 if out else 1)), record("D", store, day, 9, 10 * peak)]
            rows += [record("X", store, day, 9, 10, "other")]
    feed = spark.createDataFrame(rows + rows[:50], STOCK_FEED_SCHEMA)
    products = spark.createDataFrame([("A", "C"), ("B", "C"), ("D", "C"), ("X", "other")], "product_id string, category string")
    found = {(r.product_id, r.substitute_id): r for r in stockout_substitution(feed, products).collect()}
    assert set(found) == {("A", "B"), ("A", "D")}
    # S1 usually sells 10 of B and D; the other stores sell 12 on average because of the peak.
    assert found["A", "B"].n_gaps == 2
    assert found["A", "B"].lift_pct == pytest.approx(100 * ((6 - 3 / 1.2) + (2 - 1 / 1.2)) / 2)
    assert found["A", "D"].lift_pct == pytest.approx(100 * ((3 - 3 / 1.2) + (1 - 1 / 1.2)) / 2)
