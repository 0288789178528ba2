"""Work that must not grow faster than its input.  All records are made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

from shelfwise.operators import normalize, segmentation, stock, substitution, suppliers
from shelfwise.schemas import STOCK_FEED_SCHEMA
from shelfwise.streaming import dedup, low_inventory
from tests.test_new_and_late_data import record


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan(df)))


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), STOCK_FEED_SCHEMA)


def test_product_attributes_are_found_without_sorting_readings(spark):
    first, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = feed(spark, record(later, category="A"), record(first, category="C"), record(first, category="B"), record(first, "P2", None), record(first, "P2", "A"))
    found = normalize.dim_products(rows)
    assert {(r.product_id, r.category) for r in found.collect()} == {("P1", "B"), ("P2", None)}
    assert re.search(r"HashAggregate\(keys=\[product_id.*partial_min\(date", plan(found))


def test_only_empty_shelves_are_grouped_for_late_deliveries(spark):
    orders = spark.createDataFrame([(1, "V1", "S1", "P1", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 5)], "po_id long, supplier_id string, store_id string, product_id string, ordered_on date, promised_on date, units_ordered int")
    receipts = spark.createDataFrame([], "po_id long, receipt_no int, received_on date, units_received int, units_rejected int")
    days = [dt.date(2024, 1, d) for d in (4, 5, 6)]
    # Out on the 4th; on the 5th another count is negative; on the 6th there is stock.
    rows = feed(spark, record(days[0], level=0), record(days[0], level=3), record(days[1], level=0), record(days[1], level=-1), record(days[2], level=9))
    found = suppliers.late_delivery_stockouts(rows, orders, receipts)
    assert [r.stockout_dates for r in found.collect()] == [1]
    assert re.search(r"inventory_level#\d+ <= 0", plan(found))


def test_reconciliation_moves_records_twice(spark):
    assert shuffles(stock.stock_reconciliation(feed(spark, record(dt.date(2024, 1, 1))))) == 2


def test_substitutes_are_paired_where_their_store_is(spark):
    rows = feed(spark, record(dt.date(2024, 1, 1)))
    products = spark.createDataFrame([("P1", "Food")], "product_id string, category string")
    # The only join attaches the category.
    assert len(re.findall(r"HashJoin|MergeJoin", plan(substitution.stockout_substitution(rows, products)))) == 1


def test_store_segments_read_profiles_that_are_computed_once(spark):
    one = [record(dt.date(2024, 1, d), sold=d) for d in (1, 2, 3)]
    other = [(r[0], "S2", *r[2:6], 50, *r[7:]) for r in one]
    rows = feed(spark, *one, *other)
    found = segmentation.store_clustering(rows, normalize.dim_products(rows))
    assert {(r.store_id, r.total_units) for r in found.collect()} == {("S1", 6), ("S2", 150)}
    assert "Aggregate" not in plan(found)


def test_deduplicating_stream_keeps_no_state_beside_its_table(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    day, early, late = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 5, 2)
    # The copy that arrived first comes in the second run.
    for batch, received in ((2, late), (1, early), (3, late)):
        feed(spark, record(day, batch=batch, received=received)).write.mode("append").parquet(landing)
        dedup.start(spark, landing, out, checkpoint).awaitTermination()
    assert [(r.batch_id, r.received_at) for r in dedup.distinct_records(spark, out).collect()] == [(1, early)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_latest_levels_are_kept_without_sorting(spark):
    days = [dt.date(1969, 12, 30), dt.date(2024, 1, 2)]
    rows = feed(
        spark,
        *[record(days[1], level=x) for x in (5, None, -3)],
        record(days[0], level=1),
        record(days[0], "P2", level=None),
        *[record(days[0], "P3", level=x) for x in (2**31 - 1, None)],
    )
    found = low_inventory._latest(rows)
    assert {(r.product_id, r.date, r.inventory_level) for r in found.collect()} == {("P1", days[1], -3), ("P2", days[0], None), ("P3", days[0], 2**31 - 1)}
    assert "Sort" not in plan(found)
