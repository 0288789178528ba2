"""What happens when data arrives while a session runs, arrives late or arrives twice.

All records are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import quality, stock
from shelfwise.plans import jobs, warehouse
from shelfwise.schemas import FEED_LINES_SCHEMA, STOCK_FEED_SCHEMA
from shelfwise.sources import committed
from shelfwise.streaming import bronze_ingest, daily_sales


def record(day, product="P1", category="Food", level=10, sold=1, ordered=0, batch=1, received=None):
    received = received or dt.datetime.combine(day, dt.time(6))
    return (day, "S1", product, category, "North", level, sold, ordered, 1.0, None, None, "Sunny", False, None, "Spring", batch, received)


def land(spark, rows, folder):
    spark.createDataFrame(rows, STOCK_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/stock_feed.parquet")


def test_report_sees_a_file_that_lands_in_a_running_session(spark, tmp_path):
    day = dt.date(2024, 3, 2)
    land(spark, [record(day, category="Food")], tmp_path)
    assert {(r.product_id, r.category) for r in jobs.stock_by_product(spark, str(tmp_path)).collect()} == {("P1", "Food")}
    land(spark, [record(dt.date(2024, 3, 1), category="Books"), record(day, "P2", "Toys")], tmp_path)
    found = {(r.product_id, r.category) for r in jobs.stock_by_product(spark, str(tmp_path)).collect()}
    assert found == {("P1", "Books"), ("P2", "Toys")}


def test_month_end_stock_leaves_out_series_that_start_later(spark):
    rows = [record(dt.date(2024, 12, 5)), record(dt.date(2025, 1, 3), "P2")]
    found = stock.stock_asof_month_end(spark.createDataFrame(rows, STOCK_FEED_SCHEMA)).collect()
    assert [(r.product_id, r.month_end) for r in found] == [("P1", dt.date(2024, 12, 31))]


def test_reconciliation_counts_a_resent_record_once(spark):
    rows = [record(dt.date(2024, 1, 1)), record(dt.date(2024, 1, 2), level=12, sold=3, ordered=5)]
    again = [(*row[:15], 2, row[16]) for row in rows]
    found = stock.stock_reconciliation(spark.createDataFrame(rows + again, STOCK_FEED_SCHEMA)).collect()
    assert [(r.expected_level, r.status) for r in found] == [(12, "match")]


def test_quarantined_records_get_a_table(spark, tmp_path):
    land(spark, [record(dt.date(2024, 1, 1)), record(dt.date(2024, 1, 1), product=None)], tmp_path)
    returned = jobs.null_key_quarantine(spark, str(tmp_path))
    folder = f"{warehouse.warehouse_root(spark, str(tmp_path))}/null_key_quarantine"
    written = committed.read_parts(spark, folder, [committed.latest(spark, folder)[1]], returned.schema)
    assert written.count() == returned.count() == 1


def test_letters_whose_lower_case_needs_composing_are_one_value(spark):
    rows = [record(dt.date(2024, 1, 1), category=c) for c in ("J̌", "ǰ")]
    found = quality.text_variant_audit(spark.createDataFrame(rows, STOCK_FEED_SCHEMA)).where("column_name = 'category'")
    assert [r.n_variants for r in found.collect()] == [2]


def run(query: StreamingQuery) -> None:
    query.awaitTermination()


def test_ingest_waits_for_a_file_that_is_not_registered_yet(spark, tmp_path):
    landing, out, checkpoint, register = (str(tmp_path / n) for n in ("in", "out", "checkpoint", "batches"))

    def add_batch(batch):
        arrived = F.lit(f"2024-12-2{batch} 06:00:00").cast("timestamp_ntz")
        spark.range(batch, batch + 1).select(F.col("id").alias("batch_id"), arrived.alias("received_at")).write.mode("append").parquet(register)

    def add_line(batch):
        line = f"2024-12-19,S1,P{batch},Food,North,1,1,1,1.0,1.00,0.00,Sunny,0,1.00,Winter"
        spark.createDataFrame([(batch, 2, line)], FEED_LINES_SCHEMA).write.mode("append").parquet(landing)

    def ingest():
        run(bronze_ingest.start(spark, landing, lambda: spark.read.parquet(register), out, checkpoint))

    add_batch(1)
    add_line(1)
    ingest()
    add_line(2)
    with pytest.raises(Exception, match="not registered yet"):
        ingest()
    add_batch(2)
    ingest()
    assert sorted(r.product_id for r in bronze_ingest.bronze_rows(spark, out).collect()) == ["P1", "P2"]


def test_a_record_exactly_seven_days_late_counts_in_a_later_micro_batch(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    arrived = dt.datetime(2024, 1, 8, 6)
    for day in (dt.date(2024, 1, 8), dt.date(2024, 1, 1)):
        spark.createDataFrame([record(day, received=arrived)], STOCK_FEED_SCHEMA).write.mode("append").parquet(landing)
        run(daily_sales.start(spark, landing, out, checkpoint))
    assert sorted(r.date.day for r in daily_sales.current_totals(spark, out).collect()) == [1, 8]
