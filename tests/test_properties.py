"""Invariants of the reports on random small feeds.

The feeds are made up by the test: a few stores, regions (with case and
space variants), products (with padded and empty codes), NULLs in every
field, repeated records and very large stock counts.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import normalize, stock
from shelfwise.operators.readings import usable_readings
from shelfwise.schemas import STOCK_FEED_SCHEMA

START = dt.date(2024, 1, 1)
ARRIVED = dt.datetime(2024, 6, 1)

record = st.tuples(
    st.one_of(st.none(), st.integers(0, 90).map(lambda d: START + dt.timedelta(days=d))),
    st.sampled_from(["S1", "S2", " S1", None, ""]),
    st.sampled_from(["P1", "P2", "P3 ", None, " "]),
    st.sampled_from(["Food", "Toys, Games", None]),
    st.sampled_from(["North", "north", "South ", None]),
    st.one_of(st.none(), st.integers(-5, 60), st.just(2_000_000_000)),
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.integers(0, 40)),
    st.sampled_from(["Sunny", "Rainy", None]),
    st.one_of(st.none(), st.booleans()),
)


def _feed(spark, rows):
    full = [
        (d, s, p, c, r, lvl, sold, ordered, None, None, None, w, promo, None, "Winter", i, ARRIVED)
        for i, (d, s, p, c, r, lvl, sold, ordered, w, promo) in enumerate(rows)
    ]
    return spark.createDataFrame(full, STOCK_FEED_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40))
def test_latest_reading_matches_python(spark, rows):
    readings = usable_readings(_feed(spark, rows))
    want: dict = {}
    for r in readings.select("store_id", "region", "product_id", "date", "inventory_level").collect():
        key = (r.store_id, r.region, r.product_id)
        rank = (r.date, r.inventory_level is not None, -(r.inventory_level or 0))
        if key not in want or rank > want[key][0]:
            want[key] = (rank, r.inventory_level, r.date)
    got = {tuple(r[:3]): (r.inventory_level, r.date) for r in stock.latest_inventory(readings).collect()}
    assert got == {k: (v[1], v[2]) for k, v in want.items()}
    assert readings.where(F.col("store_id").startswith(" ")).count() == 0
