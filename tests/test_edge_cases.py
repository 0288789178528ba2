"""Edge cases of the report rules, on small feeds made up by the test."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import normalize, stock
from shelfwise.operators.readings import usable_readings
from shelfwise.schemas import STOCK_FEED_SCHEMA

DAY = dt.date(2024, 3, 31)
ARRIVED = dt.datetime(2024, 4, 1, 6, 0)


def feed(spark, rows):
    """Rows of (date, store, product, region, level, sold) with the other fields filled in."""
    full = [
        (d, s, p, "Food", r, lvl, sold, 0, 1.0, None, None, "Sunny", False, None, "Spring", i, ARRIVED)
        for i, (d, s, p, r, lvl, sold) in enumerate(rows)
    ]
    return usable_readings(spark.createDataFrame(full, STOCK_FEED_SCHEMA))


def test_stock_sums_do_not_overflow(spark):
    rows = [(DAY, "S1", "P1", "North", 2_000_000_000, 1), (DAY, "S2", "P1", "North", 2_000_000_000, 1)]
    readings = feed(spark, rows)
    assert stock.stock_by_product(readings, normalize.dim_products(readings)).first().total_stock == 4_000_000_000


def test_codes_are_trimmed_and_regions_compare_exactly(spark):
    rows = [
        (DAY, " S1", "P1 ", "North", 5, 1),
        (DAY, "S1 ", " P1", "north", 5, 1),
        (DAY, "S1", "P1", "North ", 5, 1),
        (DAY, "  ", "P1", "North", 5, 1),
        (None, "S1", "P1", "North", 5, 1),
    ]
    readings = feed(spark, rows)
    stores = sorted(tuple(r) for r in normalize.dim_stores(readings).collect())
    assert stores == [("S1", "North"), ("S1", "North "), ("S1", "north")]
