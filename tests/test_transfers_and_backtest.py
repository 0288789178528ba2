"""Stock transfers and the replayed reorder rule against plain loops, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from math import floor

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.backtest import reorder_policy_backtest
from shelfwise.operators.transfers import match_queues, stock_transfer_plan

QUEUE = "region string, product_id string, store_id string, units long"
amounts = st.dictionaries(st.sampled_from("abcdefghij"), st.integers(1, 9), max_size=10)


def greedy(needs, spares):
    """Serve the first in line from the first in line until one line is empty."""
    receivers = sorted(([u, s] for s, u in needs.items()), key=lambda x: (-x[0], x[1]))
    givers = sorted(([u, s] for s, u in spares.items()), key=lambda x: (-x[0], x[1]))
    moved = {}
    while receivers and givers:
        units = min(receivers[0][0], givers[0][0])
        moved[givers[0][1], receivers[0][1]] = units
        for line in (receivers, givers):
            line[0][0] -= units
            if not line[0][0]:
                line.pop(0)
    return moved


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=st.lists(st.tuples(amounts, amounts), min_size=1, max_size=12))
def test_queues_equal_a_greedy_loop(spark, cases):
    def queue(side):
        return spark.createDataFrame([("N", str(i), s, u) for i, case in enumerate(cases) for s, u in case[side].items()], QUEUE)

    found = {}
    for r in match_queues(queue(0), queue(1), ["region", "product_id"]).collect():
        found.setdefault(int(r.product_id), {})[r.from_store_id, r.to_store_id] = r.units
    for i, (needs, spares) in enumerate(cases):
        moved = found.get(i, {})
        assert moved == greedy(needs, spares)
        assert sum(moved.values()) == min(sum(needs.values()), sum(spares.values()))
        assert all(sum(u for (giver, _), u in moved.items() if giver == s) <= n for s, n in spares.items())
        assert all(sum(u for (_, receiver), u in moved.items() if receiver == s) <= n for s, n in needs.items())


def test_transfers_stay_in_a_region_and_ignore_impossible_stock(spark):
    # Every series sells 10 a day, so its target is 80.
    levels = {("A", "N"): 100, ("B", "N"): 50, ("C", "N"): 75, ("D", "N"): 2_000_000, ("E", "S"): 0, ("F", "N"): None, ("G", "n"): 500}
    rows = [(s, r, "p", dt.date(2024, 1, 5), level, 10) for (s, r), level in levels.items()]
    readings = spark.createDataFrame(rows, "store_id string, region string, product_id string, date date, inventory_level int, units_sold int")
    assert [tuple(r) for r in stock_transfer_plan(readings).collect()] == [("N", "p", "A", "B", 20)]


def replayed(history, lead=7, safety=10, lookback=30):
    """The reorder rule day by day; history maps dates to the units of their readings."""
    stock, open_orders, lost, out, n_orders, levels = None, [], 0, 0, 0, []
    for today in sorted(history):
        recent = [u for d, units in history.items() if today - lookback <= d <= today for u in units]
        point = floor(Fraction(lead * sum(recent), len(recent)) + Fraction(1, 2))
        stock = point + safety if stock is None else stock
        stock += sum(u for d, u in open_orders if d <= today - lead)
        open_orders = [(d, u) for d, u in open_orders if d > today - lead]
        served = min(stock, sum(history[today]))
        lost += sum(history[today]) - served
        stock -= served
        position = stock + sum(u for _, u in open_orders)
        if position < point:
            open_orders.append((today, point + safety - position))
            n_orders += 1
        out += stock == 0
        levels.append(stock)
    demand = sum(map(sum, history.values()))
    return len(history), demand, lost, out, n_orders, pytest.approx(sum(levels) / len(levels))


def test_backtest_equals_a_day_by_day_loop(spark):
    rng = random.Random(7)
    rows, want = [], {}
    for series in range(60):
        history = {}
        for day in range(rng.choice([1, 5, 40, 200])):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                units = rng.choice([None, -3, 0, 1, 2, 5, 9, 300])
                rows.append((f"S{series}", "N", "p", dt.date(2024, 1, 1) + dt.timedelta(day), units))
                if units is not None:
                    history.setdefault(day, []).append(max(units, 0))
        if history:
            want[f"S{series}"] = replayed(history)
    readings = spark.createDataFrame(rows, "store_id string, region string, product_id string, date date, units_sold int")
    found = {r.store_id: tuple(r)[3:] for r in reorder_policy_backtest(readings).collect()}
    assert found == want
    assert reorder_policy_backtest(readings.where("units_sold is null")).count() == 0
