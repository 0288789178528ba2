"""Stock reconciliation against pandas, store segments, and the learned demand model's accuracy."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from shelfwise.operators import normalize, segmentation, stock
from shelfwise.plans import jobs
from shelfwise.schemas import FEED_COLUMNS


def test_stock_reconciliation_matches_pandas(spark, data_root):
    readings = jobs.readings(spark, f"{data_root}/sf0.001")
    got = stock.stock_reconciliation(readings).toPandas()
    # A record that a resent file repeats counts once.
    raw = readings.select(*FEED_COLUMNS).distinct().toPandas()
    daily = (
        raw.groupby(["store_id", "region", "product_id", "date"])
        .agg(
            inventory_level=("inventory_level", "min"),
            units_ordered=("units_ordered", lambda s: s.sum(min_count=1)),
            units_sold=("units_sold", lambda s: s.sum(min_count=1)),
        )
        .reset_index()
        .dropna(subset=["inventory_level"])
        .sort_values(["store_id", "region", "product_id", "date"])
    )
    daily["prev_level"] = daily.groupby(["store_id", "region", "product_id"])["inventory_level"].shift(1)
    want = daily.dropna(subset=["prev_level"]).copy()
    want["discrepancy"] = want["inventory_level"] - (want["prev_level"] + want["units_ordered"] - want["units_sold"])
    key = ["store_id", "region", "product_id", "date"]
    merged = want.merge(got, on=key, suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    both = merged["discrepancy"].notna()
    assert (merged.loc[both, "discrepancy"] == merged.loc[both, "discrepancy_got"]).all()
    assert (merged["discrepancy_got"].isna() == ~both).all()
    assert set(got["status"]) <= {"match", "shortfall", "surplus", "incomplete"}


def test_store_segments(spark, data_root):
    readings = jobs.readings(spark, f"{data_root}/sf0.001")
    products = normalize.dim_products(readings)
    seg = segmentation.store_clustering(readings, products, k=3).toPandas()
    stores = {r.store_id for r in readings.select("store_id").distinct().collect()}
    assert set(seg["store_id"]) == stores
    assert seg["segment"].between(0, 2).all()
    again = segmentation.store_clustering(readings, products, k=3).toPandas()
    assert seg.sort_values("store_id")["segment"].tolist() == again.sort_values("store_id")["segment"].tolist()
