"""Audits of keys and attributes, with results worked out by hand on records made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import quality
from shelfwise.schemas import FEED_BATCHES_SCHEMA, STOCK_FEED_SCHEMA

MON, TUE = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

# store_id, region, date, product_id, category, price, seasonality
RECORDS = [
    ("S1", "North", MON, "P1", "Tea", "1.00", None),
    ("S1", "North", MON, "P1", "Tea", "1.00", None),  # repeats the first
    (" S1", "north", MON, "P1 ", "tea", "1.00", None),  # other region, other spelling of the category
    ("S1", None, TUE, "p1", "Tea", "1.00", None),  # another product code
    ("S2", "North", MON, "P2", None, None, None),
    ("S2 ", "North", TUE, " P2", None, None, "Winter"),
    ("s2", "East", None, "P3", "Tea", "2.00", None),
    (None, "East", MON, "  ", "Tea", "2.00", None),
    ("  ", "East", MON, None, "Tea", "3.00", None),
]


@pytest.fixture(scope="module")
def feed(spark):
    names = ["store_id", "region", "date", "product_id", "category", "price", "seasonality"]
    rows = [dict(zip(names, r)) for r in RECORDS]
    rows = [r | {"price": r["price"] and Decimal(r["price"])} for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in STOCK_FEED_SCHEMA.fieldNames()) for r in rows], STOCK_FEED_SCHEMA)


def found(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_products_on_several_records_and_their_variants(feed):
    assert found(quality.duplicate_products(feed)) == {("P1", 3, 2), ("P2", 2, 2)}


def test_stores_under_several_regions(feed):
    # A missing region is none, and s2 is not S2.
    assert found(quality.store_region_conflicts(feed)) == {("S1", 2)}


def test_repeated_and_incomplete_keys(feed):
    assert found(quality.primary_key_violations(feed)) == {
        ("products", "P1", None, None, None, 3),
        ("products", "P2", None, None, None, 2),
        ("products", None, None, None, None, 2),
        ("weather", None, "S1", "North", MON, 2),
        ("weather", None, "S1", None, TUE, 1),
        ("weather", None, "s2", "East", None, 1),
        ("weather", None, None, "East", MON, 2),
    }


def test_stores_that_deliver_no_files(spark, feed):
    files = [(n, "f", store, "daily", dt.datetime(2024, 1, 3), None) for n, store in enumerate(["S1", "S1", "S3"])]
    assert found(quality.foreign_key_orphans(feed, spark.createDataFrame(files, FEED_BATCHES_SCHEMA))) == {("S2", 2), ("s2", 1)}
    assert found(quality.foreign_key_orphans(feed.limit(0), spark.createDataFrame(files, FEED_BATCHES_SCHEMA))) == set()
