"""Streaming jobs end with the same results as their batch counterparts, across restarts.

Input files are written by the test in waves of arrival time; after each
wave the stream runs to the end of the available files and stops, so every
later wave is a restart from the checkpoint.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import normalize
from shelfwise.operators.readings import usable_readings
from shelfwise.plans import warehouse
from shelfwise.schemas import FEED_COLUMNS
from shelfwise.sources import committed, tables
from shelfwise.streaming import bronze_ingest, daily_sales, dedup, epochs, low_inventory
from tests.bags import bag_difference


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _waves(spark, rows, landing, run, unit="quarter"):
    periods = [r[0] for r in rows.select(F.date_trunc(unit, "received_at")).distinct().orderBy(1).collect()]
    for p in periods:
        rows.where(F.date_trunc(unit, "received_at") == F.lit(p)).write.mode("append").parquet(landing)
        run()


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return tables.stock_feed(spark, f"{data_root}/odd")


def test_dedup_stream_keeps_first_arrivals(spark, feed, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _waves(spark, feed, landing, lambda: dedup.start(spark, landing, out, ckpt).awaitTermination())
    want = (
        feed.groupBy(*FEED_COLUMNS)
        .agg(F.min(F.struct("received_at", "batch_id")).alias("m"))
        .select(*FEED_COLUMNS, "m.batch_id", "m.received_at")
    )
    assert not bag_difference(_rows(dedup.distinct_records(spark, out)), _rows(want))


def test_daily_sales_stream_drops_only_too_late_rows(spark, feed, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _waves(spark, feed, landing, lambda: daily_sales.start(spark, landing, out, ckpt).awaitTermination(), "month")
    accepted = usable_readings(feed).where(F.datediff(F.to_date("received_at"), "date") <= 7)
    want = accepted.groupBy("store_id", "region", "date").agg(
        F.sum("units_sold").alias("units_sold"), F.count("*").alias("n_rows")
    )
    assert not bag_difference(_rows(daily_sales.current_totals(spark, out)), _rows(want))


def test_stream_and_batch_runs_share_the_bronze_table(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    feed, lines, batches = tables.stock_feed(spark, d), tables.feed_lines(spark, d), tables.feed_batches(spark, d)
    landing, bronze, ckpt = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    middle = lines.select(F.expr("percentile_disc(0.5) within group (order by batch_id)")).first()[0]

    def stream(rows, checkpoint=ckpt):
        rows.repartition(3).write.mode("append").parquet(landing)
        bronze_ingest.start(spark, landing, lambda: batches, bronze, checkpoint, max_files_per_trigger=1).awaitTermination()

    # The stream lands the older files in pieces, a batch run the feed and the rest; then the stream sees the rest too.
    stream(lines.where(F.col("batch_id") <= middle))
    landed = warehouse.read_bronze(spark, bronze).count()
    assert landed == bronze_ingest.bronze_rows(spark, bronze).count() > 0
    ledger = _rows(warehouse.bronze_load(spark, feed, lines, batches, bronze))
    stream(lines.where(F.col("batch_id") > middle))
    # A stream that starts over from nothing finds every file landed.
    stream(lines.limit(0), str(tmp_path / "other"))

    clean = str(tmp_path / "clean")
    assert not bag_difference(ledger, _rows(warehouse.bronze_load(spark, feed, lines, batches, clean)))
    for read in (warehouse.read_landed, warehouse.bronze_quarantine):
        assert not bag_difference(_rows(read(spark, bronze)), _rows(read(spark, clean)))


def test_a_replayed_micro_batch_replaces_its_output(spark, tmp_path):
    root = str(tmp_path / "out")
    schema = "v long"
    for value in (1, 2):
        token = committed.fresh_token()
        committed.write_part(spark.createDataFrame([(value,)], schema), f"{root}/data", token)
        epochs.commit_epoch(spark, root, token, 0)
    token = committed.fresh_token()
    committed.write_part(spark.createDataFrame([(3,)], schema), f"{root}/data", token)
    epochs.commit_epoch(spark, root, token, 1)
    got = sorted(r.v for r in epochs.read_epochs(spark, root, "data", spark.createDataFrame([], schema).schema).collect())
    assert got == [2, 3]


def test_daily_sales_stream_accepts_records_dated_after_arrival(spark, tmp_path):
    # Records made up for the test; one is dated far after its arrival, which
    # must neither be lost nor push the watermark past later accepted rows.
    from shelfwise.schemas import STOCK_FEED_SCHEMA
    import datetime as dt

    def rec(day, arrived, units, batch):
        return (day, "S1", "P1", "Food", "North", 5, units, 0, 1.0, None, None, "Sunny", False, None, "Spring", batch,
                arrived)

    waves = [
        [rec(dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), 3, 1), rec(dt.date(2024, 3, 1), dt.datetime(2024, 1, 2), 7, 1)],
        [rec(dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), 4, 2), rec(dt.date(2024, 1, 1), dt.datetime(2024, 1, 20), 9, 3)],
    ]
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows in waves:
        spark.createDataFrame(rows, STOCK_FEED_SCHEMA).write.mode("append").parquet(landing)
        daily_sales.start(spark, landing, out, ckpt).awaitTermination()
    got = sorted((r.date, r.units_sold, r.n_rows) for r in daily_sales.current_totals(spark, out).collect())
    assert got == [(dt.date(2024, 1, 1), 3, 1), (dt.date(2024, 1, 2), 4, 1), (dt.date(2024, 3, 1), 7, 1)]
