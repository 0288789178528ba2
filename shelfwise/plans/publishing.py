"""Jobs that publish decisions: monthly figures that are closed for good, and the replenishment plan.

Each run writes its tables to fresh folders and makes them visible together by one
commit, so a run that dies half-way changes nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import purchasing, sales_close, transfers
from shelfwise.sources import committed


def publish_sales_close(spark: SparkSession, feed: DataFrame, close_dir: str, grace_days: int = 5) -> DataFrame:
    """Write the monthly sales postings of ``feed`` and return all of them.

    Months are closed as of the newest arrival.  A run writes the months that closed
    since the last one, once and for all, and replaces those still open.
    """
    postings = sales_close.monthly_sales_postings(feed, grace_days)
    open_from = feed.select(sales_close.earliest_open_month(F.max("received_at"), grace_days)).first()[0] or ""
    last = committed.latest(spark, close_dir)
    written_until = last[2] if last else ""
    open_from = max(open_from, written_until)
    token = committed.fresh_token()
    unwritten = postings.where(F.col("posting_month") >= written_until)
    parts = unwritten.withColumn("state", F.when(F.col("posting_month") < open_from, "closed").otherwise("open"))
    committed.write_part(parts, f"{close_dir}/postings", token, partition_by="state")
    committed.commit(spark, close_dir, token, open_from)
    return read_sales_close(spark, close_dir)


def read_sales_close(spark: SparkSession, close_dir: str) -> DataFrame:
    """The monthly sales postings as last published: every closed month as it was closed, and the open ones."""
    runs = committed.commit_log(spark, close_dir)
    # A run has closed months only if it moved the first open month on.
    before = [""] + [first_open for _, _, first_open in runs]
    closing = [token for (_, token, first_open), last in zip(runs, before) if first_open != last]
    newest = [token for _, token, _ in runs[-1:]]
    schema = T.StructType.fromDDL(sales_close.POSTINGS_SCHEMA + ", part string, state string")
    rows = committed.read_parts(spark, f"{close_dir}/postings", sorted({*closing, *newest}), schema)
    return rows.where((F.col("state") == "closed") | F.col("part").isin(newest)).drop("part", "state")


def replenishment_run(spark: SparkSession, readings: DataFrame, plan_dir: str, budget: Decimal | None = None) -> DataFrame:
    """Write the plan of transfers between stores and the orders for what is still missing; return the orders.

    Both become visible together, and a rerun replaces them, so nothing is ordered twice.
    """
    token = committed.fresh_token()
    committed.write_part(transfers.stock_transfer_plan(readings), f"{plan_dir}/transfers", token)
    moved = spark.read.parquet(f"{plan_dir}/transfers/part={token}")
    orders = purchasing.orders_within_budget(purchasing.still_short(readings, moved), budget)
    committed.write_part(orders, f"{plan_dir}/orders", token)
    committed.commit(spark, plan_dir, token, "replenishment")
    return read_plan(spark, plan_dir, "orders")


def read_plan(spark: SparkSession, plan_dir: str, table: str) -> DataFrame:
    """``transfers`` or ``orders`` of the newest replenishment run."""
    _, token, _ = committed.latest(spark, plan_dir)
    return spark.read.parquet(f"{plan_dir}/{table}/part={token}")
