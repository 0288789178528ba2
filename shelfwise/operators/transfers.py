"""Transfers between the stores of a region, to cover shortages before anything is ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.replenishment import stock_against_target
from shelfwise.schemas import SERIES


def match_queues(needs: DataFrame, spares: DataFrame, group: list[str]) -> DataFrame:
    """Serve one queue from another, first from first, until either is used up.

    Both have the columns of ``group``, store_id and units (above 0).  The largest
    amounts stand first, ties by store_id.  Returns one row per pair of stores between
    which units move: ``group``, from_store_id, to_store_id and units.

    Every store owns a stretch of its queue's running total.  The ends of all stretches
    cut a group's units into pieces that have one giver and one receiver each, so no pair
    that exchanges nothing is ever looked at.  A group has at most two rows per store.
    """
    line = Window.partitionBy(*group).orderBy(F.col("units").desc(), "store_id").rowsBetween(Window.unboundedPreceding, 0)

    def stretches(queue: DataFrame, name: str) -> DataFrame:
        return queue.select(*group, F.sum("units").over(line).alias("end"), F.col("store_id").alias(name))

    ends = (
        stretches(spares, "giver")
        .unionByName(stretches(needs, "receiver"), allowMissingColumns=True)
        .groupBy(*group, "end")
        .agg(F.max("giver").alias("giver"), F.max("receiver").alias("receiver"))
    )
    # The stretch that a piece lies in is the next one that ends, on either side.
    onwards = Window.partitionBy(*group).orderBy(F.col("end").desc())
    pieces = ends.select(
        *group,
        F.last("giver", ignorenulls=True).over(onwards.rowsBetween(Window.unboundedPreceding, 0)).alias("from_store_id"),
        F.last("receiver", ignorenulls=True).over(onwards.rowsBetween(Window.unboundedPreceding, 0)).alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(onwards), F.lit(0))).alias("units"),
    )
    return pieces.dropna(subset=["from_store_id", "to_store_id"])


def needs_and_spares(
    readings: DataFrame, lookback_days: int = 30, lead_time_days: int = 7, safety_stock: int = 10, max_stock: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Series below their target stock and series above it, with the units (above 0) that they lack or can spare.

    The target is the reorder point with safety stock.  A level above ``max_stock`` is
    too high to be true and gives nothing away.
    """
    stock = stock_against_target(readings, lookback_days, lead_time_days, safety_stock).dropna(subset=["inventory_level", "target"])
    above = stock.withColumn("units", (F.col("inventory_level") - F.col("target")).cast("long")).drop("target")
    needs = above.where("units < 0").withColumn("units", -F.col("units"))
    return needs, above.where((F.col("units") > 0) & (F.col("inventory_level") <= max_stock))


def stock_transfer_plan(
    readings: DataFrame, lookback_days: int = 30, lead_time_days: int = 7, safety_stock: int = 10, max_stock: int = 1_000_000
) -> DataFrame:
    """Units to move from stores above their target stock to stores of the region below it."""
    needs, spares = needs_and_spares(readings, lookback_days, lead_time_days, safety_stock, max_stock)
    return match_queues(needs, spares, ["region", "product_id"])
