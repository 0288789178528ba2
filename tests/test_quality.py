"""Audits without reference SQL, checked against plain-Python calculations."""

from __future__ import annotations

import pytest

from shelfwise.operators import quality
from shelfwise.schemas import FEED_COLUMNS
from shelfwise.sources import tables
from tests.reference_parse import KINDS, clean, convert, split, width_violations


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_type_violations(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    feed, lines = tables.stock_feed(spark, d), tables.feed_lines(spark, d)
    want = [0] * 15
    for r in feed.select(*FEED_COLUMNS).collect():
        for i, v in enumerate(width_violations([x if isinstance(x, str) else None for x in r])):
            want[i] += v
    for r in lines.collect():
        text = clean(r.line, r.line_no)
        if r.line_no == 1 or text == "":
            continue
        fields = split(text)
        if len(fields) != 15:
            continue
        widths = width_violations(fields)
        for i, (raw, kind) in enumerate(zip(fields, KINDS)):
            ok, _ = convert(raw, kind)
            want[i] += int(widths[i] or not ok)
    got = quality.type_violations(feed, lines).collect()
    assert [r.column_name for r in got] == FEED_COLUMNS
    assert [r.n_rows for r in got] == want


def test_text_variants_ignore_case_spaces_and_composition(spark):
    # Values made up for the test: one category in composed and decomposed form.
    composed, decomposed = "Caf\u00e9 & Bakery", "Cafe\u0301 & Bakery"
    rows = [
        ("S001", "P1", composed, "North"),
        ("S001 ", "P1", decomposed, "north"),
        ("s001", "P2", "Toys", "North "),
        ("S002", "P2", "Toys", "South"),
    ]
    feed = spark.createDataFrame(rows, "store_id string, product_id string, category string, region string")
    got = {(r.column_name, r.normalized_value): (r.n_variants, r.n_rows) for r in quality.text_variant_audit(feed).collect()}
    assert got == {
        ("store_id", "s001"): (3, 3),
        ("category", "caf\u00e9 & bakery"): (2, 2),
        ("region", "north"): (3, 3),
    }


def test_reading_anomalies_match_pandas(spark, data_root):
    from shelfwise.plans import jobs

    readings = jobs.readings(spark, f"{data_root}/odd")
    got = quality.reading_anomalies(readings).toPandas()
    raw = readings.select("store_id", "region", "product_id", "date", "inventory_level", "units_sold").toPandas()
    key = ["store_id", "region", "product_id"]
    stats = raw.groupby(key)["units_sold"].agg(mu="mean", sd="std").reset_index()
    rows = raw.merge(stats, on=key)
    want = []
    for r in rows.itertuples():
        level, units = r.inventory_level, r.units_sold
        if level == level and level is not None and level < 0:
            want.append((r.store_id, r.region, r.product_id, r.date, "negative_stock"))
        if level == level and level is not None and level > 1_000_000:
            want.append((r.store_id, r.region, r.product_id, r.date, "implausible_stock"))
        if units == units and units is not None and r.sd == r.sd and r.sd > 0 and (units - r.mu) / r.sd > 4:
            want.append((r.store_id, r.region, r.product_id, r.date, "sales_spike"))
    have = sorted((r.store_id, r.region, r.product_id, r.date, r.reason) for r in got.itertuples())
    assert have == sorted(want)
    spikes = got[got["reason"] == "sales_spike"]
    assert spikes["z"].notna().all() and got[got["reason"] != "sales_spike"]["z"].isna().all()
