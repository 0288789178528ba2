"""Flag purchase orders that miss their promised date, as orders and deliveries arrive.

Orders and deliveries are two streams with one clock: the latest delivery date seen so
far.  Spark's state store keeps what is known of every order, whichever of its rows came
first, and hands on only the orders that a micro-batch changed.  Those replace their rows
in a table of waiting orders, stored in folders per promised month, of which only the
touched ones are rewritten.  Whether a waiting order is overdue follows from the clock
when the table is read, so time passing rewrites nothing.

A changed order arrives with all that is known of it.  Applying a micro-batch again
after a restart therefore changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import month_text
from shelfwise.operators.suppliers import supplier_code
from shelfwise.schemas import DATE, GOODS_RECEIPTS_SCHEMA, LONG, PURCHASE_ORDERS_SCHEMA, STRING, struct
from shelfwise.sources import committed

WAITING = struct(
    ("po_id", LONG), ("supplier_id", STRING), ("store_id", STRING), ("product_id", STRING), ("promised_on", DATE), ("first_received_on", DATE)
)
OVERDUE_COLUMNS = [*WAITING.fieldNames(), "days_late"]
_WITH_MONTH = T.StructType([*WAITING.fields, T.StructField("month", STRING, True)])


def known_orders(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """What is known of each order: its row, if it came, and its first and last delivery dates."""
    order = F.struct(supplier_code().alias("supplier_id"), *[F.trim(c).alias(c) for c in ("store_id", "product_id")], "promised_on")
    placed = orders.where(F.col("promised_on").isNotNull()).select("po_id", order.alias("order"))
    arrived = receipts.where(F.col("received_on").isNotNull()).select("po_id", "received_on")
    return (
        placed.unionByName(arrived, allowMissingColumns=True)
        .groupBy("po_id")
        .agg(F.max("order").alias("order"), F.min("received_on").alias("first_received_on"), F.max("received_on").alias("last_received_on"))
    )


def _snapshot(spark: SparkSession, out_dir: str) -> dict:
    entry = committed.latest(spark, out_dir)
    return json.loads(entry[2]) if entry else {"clock": None, "months": {}}


def _read_months(spark: SparkSession, out_dir: str, months: dict[str, str]) -> DataFrame:
    """Waiting orders promised in the given months, each month read from the run that last wrote it."""
    if not months:
        return spark.createDataFrame([], WAITING)
    return spark.read.schema(WAITING).parquet(*[f"{out_dir}/waiting/part={token}/month={month}" for month, token in sorted(months.items())])


def apply_changes(spark: SparkSession, changed: DataFrame, out_dir: str) -> None:
    """Replace the rows of ``changed`` orders in the table of waiting orders and move the clock on."""
    before = _snapshot(spark, out_dir)
    changed = changed.persist()
    latest = changed.agg(F.max("last_received_on")).first()[0]
    clock = max(filter(None, [before["clock"], latest and latest.isoformat()]), default=None)
    orders = changed.where(F.col("order").isNotNull()).select("po_id", "order.*", "first_received_on")
    # One row per calendar month of promised dates.
    touched = {r[0] for r in orders.select(month_text("promised_on")).distinct().collect()}
    earlier = _read_months(spark, out_dir, {m: t for m, t in before["months"].items() if m in touched})
    in_time = F.coalesce(F.col("first_received_on") <= F.col("promised_on"), F.lit(False))
    waiting = earlier.join(orders, "po_id", "left_anti").unionByName(orders.where(~in_time))
    token = committed.fresh_token()
    committed.write_part(waiting.withColumn("month", month_text("promised_on")), f"{out_dir}/waiting", token, partition_by="month")
    written = committed.read_parts(spark, f"{out_dir}/waiting", [token], _WITH_MONTH)
    months = {m: t for m, t in before["months"].items() if m not in touched} | {r[0]: token for r in written.select("month").distinct().collect()}
    committed.commit(spark, out_dir, token, json.dumps({"clock": clock, "months": months}))
    changed.unpersist()


def start(
    spark: SparkSession, orders_dir: str, receipts_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over the folders in which orders and deliveries land."""

    def landed(folder: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    known = known_orders(landed(orders_dir, PURCHASE_ORDERS_SCHEMA), landed(receipts_dir, GOODS_RECEIPTS_SCHEMA))
    writer = known.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda changed, _: apply_changes(changed.sparkSession, changed, out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overdue_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order that is overdue by the clock, with its first delivery if it has come since."""
    now = _snapshot(spark, out_dir)
    clock = F.lit(now["clock"] and dt.date.fromisoformat(now["clock"])).cast("date")
    late = _read_months(spark, out_dir, now["months"]).where(F.col("promised_on") < clock)
    return late.withColumn("days_late", F.datediff(F.coalesce("first_received_on", clock), "promised_on")).select(*OVERDUE_COLUMNS)
