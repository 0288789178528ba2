"""A twelve-record feed whose expected reports were worked out by hand from the rules.

The records are made up for the test.  They cover the window's first day and
the day before it, a NULL promotion flag, a quoted comma in a category, one
store in two regions, same-day ties, a NULL latest level and ratios that sit
on rounding and rating boundaries.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfwise.operators import normalize, stock
from shelfwise.operators.readings import usable_readings
from shelfwise.schemas import STOCK_FEED_SCHEMA
from tests.bags import bag_difference

d = dt.date.fromisoformat
ARRIVED = dt.datetime(2024, 4, 1, 6, 0)

ROWS = [
    (d("2024-02-29"), "S001", "P0001", "Groceries", "North", 100, 900, 50, 880.5, D("10.00"), D("5.00"), "Sunny", False, D("9.50"), "Winter"),
    (d("2024-03-01"), "S001", "P0001", "Groceries", "North", 0, 10, 40, 11.0, D("11.00"), D("0.00"), "Rainy", True, D("10.50"), "Spring"),
    (d("2024-03-31"), "S001", "P0001", "Groceries", "North", 20, 13, 0, 14.25, D("12.00"), D("10.00"), "Sunny", None, D("11.75"), "Spring"),
    (d("2024-03-31"), "S001", "P0002", "Toys, Games", "North", 70, 10, 5, 9.0, D("25.00"), D("0.00"), "Cloudy", False, D("24.00"), "Spring"),
    (d("2024-03-15"), "S001", "P0001", "Groceries", "South", 0, 5, 30, 6.0, D("11.50"), D("0.00"), "Sunny", True, D("11.00"), "Spring"),
    (d("2024-01-10"), "S002", "P0002", "Toys, Games", "East", 1, 4, 10, 3.5, D("20.00"), D("15.00"), "Snowy", False, D("21.00"), "Winter"),
    (d("2024-03-20"), "S002", "P0003", "Electronics", "East", 250, 1999, 500, 1800.0, D("99.99"), D("20.00"), "Rainy", True, D("95.00"), "Spring"),
    (d("2024-03-30"), "S003", "P0003", "Electronics", "West", 40, 23, 20, 25.0, D("98.00"), D("0.00"), "Sunny", False, D("97.00"), "Spring"),
    (d("2024-03-25"), "S003", "P0004", "Furniture", "West", 5, 2, 0, 2.0, D("150.00"), D("0.00"), "Sunny", False, D("149.00"), "Spring"),
    (d("2024-03-25"), "S003", "P0004", "Clothing", "West", 50, 4, 0, 3.0, D("30.00"), D("0.00"), "Rainy", False, D("29.00"), "Spring"),
    (d("2024-03-10"), "S002", "P0001", "Groceries", "East", 0, 6, 12, 5.0, D("11.00"), D("0.00"), "Cloudy", False, D("10.00"), "Spring"),
    (d("2024-03-11"), "S002", "P0001", "Groceries", "East", None, None, None, None, D("11.00"), None, None, None, None, "Spring"),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [r + (1000 + i, ARRIVED) for i, r in enumerate(ROWS)]
    return usable_readings(spark.createDataFrame(rows, STOCK_FEED_SCHEMA))


@pytest.fixture(scope="module")
def products(readings):
    return normalize.dim_products(readings)


def _same(df, expected):
    diff = bag_difference([tuple(r) for r in df.collect()], expected)
    assert not diff, "\n".join(diff)


def test_products_take_the_earliest_record(products):
    _same(
        products,
        [
            ("P0001", "Groceries", D("10.00"), "Winter"),
            ("P0002", "Toys, Games", D("20.00"), "Winter"),
            ("P0003", "Electronics", D("99.99"), "Spring"),
            ("P0004", "Clothing", D("30.00"), "Spring"),
        ],
    )


def test_weather_keeps_the_smallest_condition_null_first(readings):
    _same(
        normalize.dim_weather(readings),
        [
            ("S001", "North", d("2024-02-29"), "Sunny"),
            ("S001", "North", d("2024-03-01"), "Rainy"),
            ("S001", "North", d("2024-03-31"), "Cloudy"),
            ("S001", "South", d("2024-03-15"), "Sunny"),
            ("S002", "East", d("2024-01-10"), "Snowy"),
            ("S002", "East", d("2024-03-10"), "Cloudy"),
            ("S002", "East", d("2024-03-11"), None),
            ("S002", "East", d("2024-03-20"), "Rainy"),
            ("S003", "West", d("2024-03-25"), "Rainy"),
            ("S003", "West", d("2024-03-30"), "Sunny"),
        ],
    )


def test_stock_sums(readings, products):
    _same(
        stock.stock_by_product(readings, products),
        [("P0001", "Groceries", 120), ("P0002", "Toys, Games", 71), ("P0003", "Electronics", 290), ("P0004", "Clothing", 55)],
    )
    _same(
        stock.stock_by_region(readings, products),
        [
            ("East", "P0001", "Groceries", 0),
            ("East", "P0002", "Toys, Games", 1),
            ("East", "P0003", "Electronics", 250),
            ("North", "P0001", "Groceries", 120),
            ("North", "P0002", "Toys, Games", 70),
            ("South", "P0001", "Groceries", 0),
            ("West", "P0003", "Electronics", 40),
            ("West", "P0004", "Clothing", 55),
        ],
    )
