"""Streaming daily units sold per store and region, with bounded lateness.

A reading is accepted when it arrives at most ``max_late_days`` days after
its business date.  The aggregation's event time is the business date, or
the arrival day for a record dated after its arrival, so it never runs ahead
of the files received.  Spark also drops rows that lie exactly on the
watermark, so it trails by one day more than ``max_late_days``: state goes only
for dates that can no longer receive accepted readings.  Updated
totals are written per micro-batch; the current table keeps the last emitted
total of every group and adds up the groups of each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.readings import usable_readings
from shelfwise.schemas import DATE, LONG, STOCK_FEED_SCHEMA, STRING, TIMESTAMP, struct
from shelfwise.sources import committed
from shelfwise.streaming.epochs import commit_epoch, epoch_entries

UPDATES_SCHEMA = struct(
    ("store_id", STRING),
    ("region", STRING),
    ("date", DATE),
    ("event_time", TIMESTAMP),
    ("units_sold", LONG),
    ("n_rows", LONG),
    ("epoch", LONG),
)


def start(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_late_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    records = spark.readStream.schema(STOCK_FEED_SCHEMA).parquet(landing_dir)
    accepted = usable_readings(records).where(
        F.datediff(F.to_date("received_at"), F.col("date")) <= max_late_days
    )
    totals = (
        accepted.withColumn("event_time", F.least("date", F.to_date("received_at")).cast("timestamp"))
        .withWatermark("event_time", f"{max_late_days + 1} days")
        .groupBy("store_id", "region", "date", "event_time")
        .agg(F.sum("units_sold").alias("units_sold"), F.count(F.lit(1)).alias("n_rows"))
    )

    def emit(updates: DataFrame, epoch: int) -> None:
        token = committed.fresh_token()
        committed.write_part(updates.withColumn("epoch", F.lit(epoch).cast("long")), f"{out_dir}/updates", token)
        commit_epoch(updates.sparkSession, out_dir, token, epoch)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total of every (store_id, region, date) emitted so far."""
    tokens = [token for token, _ in epoch_entries(spark, out_dir).values()]
    updates = committed.read_parts(spark, f"{out_dir}/updates", tokens, UPDATES_SCHEMA)
    newest = Window.partitionBy("store_id", "region", "date", "event_time").orderBy(F.col("epoch").desc())
    latest = updates.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
    return latest.groupBy("store_id", "region", "date").agg(
        F.sum("units_sold").cast("long").alias("units_sold"), F.sum("n_rows").cast("long").alias("n_rows")
    )
