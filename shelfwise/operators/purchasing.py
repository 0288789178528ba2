"""Orders for what transfers can't cover, most urgent first, within a budget."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import running_total
from shelfwise.operators.quality import product_price_history
from shelfwise.operators.transfers import needs_and_spares
from shelfwise.schemas import SERIES


def orders_within_budget(wanted: DataFrame, budget: Decimal | None = None) -> DataFrame:
    """Place the orders in ``wanted`` (a series, days_of_cover, units, unit_price) until the budget is spent.

    The series that run out first come first; those of unknown cover come last.  The first
    order that can't be paid in full gets the whole units that the rest pays for, and is
    the last.  The default budget is half of what all orders cost, cut to the cent.
    """
    costs = wanted.withColumn("cost", (F.col("units") * F.col("unit_price")).cast("decimal(38,2)"))
    urgency = [F.col("days_of_cover").asc_nulls_last(), F.col("product_id").asc(), F.col("region").asc(), F.col("store_id").asc()]
    queue = running_total(costs, urgency, "cost", "spent")
    limit = F.lit(budget) if budget is not None else queue.select(F.floor(F.max("spent") / 2, F.lit(2))).scalar()
    payable = (
        queue.withColumn("rest", (limit - (F.col("spent") - F.col("cost"))).cast("decimal(38,2)"))
        .where("rest > 0")
        .withColumn("units", F.when(F.col("rest") >= F.col("cost"), F.col("units")).otherwise(F.expr("rest div unit_price")))
    )
    return payable.where("units > 0").select(
        *SERIES, "days_of_cover", "units", "unit_price", (F.col("units") * F.col("unit_price")).cast("decimal(38,2)").alias("cost")
    )


def still_short(readings: DataFrame, transfers: DataFrame) -> DataFrame:
    """Series that are below their target stock even after ``transfers``, with the units missing and their price."""
    needs, _ = needs_and_spares(readings)
    moved = transfers.groupBy("region", "product_id", F.col("to_store_id").alias("store_id")).agg(F.sum("units").alias("moved"))
    prices = product_price_history(readings).where("is_current and price > 0").select("product_id", F.col("price").alias("unit_price"))
    missing = needs.join(moved, SERIES, "left").withColumn("units", F.col("units") - F.coalesce("moved", F.lit(0)))
    return missing.where("units > 0").join(prices, "product_id").select(*SERIES, "days_of_cover", "units", "unit_price")
