"""Suppliers: how reliably they deliver, and the stockouts that late deliveries cause.

A receipt is one delivery against a purchase order.  Receipts equal in order and
number are copies and count once; receipts without a date tell nothing and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import clean_code


def supplier_code(c: str | Column = "supplier_id") -> Column:
    """Supplier code without edge spaces, in upper case; NULL if nothing is left."""
    return F.upper(clean_code(c))


def deliveries(receipts: DataFrame) -> DataFrame:
    """Dated receipts, each once, with the units accepted: received less rejected, never below 0."""
    accepted = F.coalesce("units_received", F.lit(0)) - F.coalesce("units_rejected", F.lit(0))
    return (
        receipts.dropDuplicates(["po_id", "receipt_no"])
        .where(F.col("received_on").isNotNull())
        .select("po_id", "received_on", F.greatest(accepted, F.lit(0)).alias("units_accepted"))
    )


def supplier_performance(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """On-time-in-full rate, fill rate and lead time of every supplier, over its due orders.

    An order is due once deliveries are known up to its promised date.  Units beyond
    the ordered ones don't make up for another order that came short.
    """
    known_until = receipts.select(F.max("received_on")).scalar()
    due = orders.where((F.col("units_ordered") > 0) & (F.col("promised_on") <= known_until))
    in_time = F.when(F.col("received_on") <= F.col("promised_on"), F.col("units_accepted"))
    # Joining and grouping by order take the same partitioning, so rows move once.
    per_order = (
        due.join(deliveries(receipts), "po_id", "left")
        .groupBy("po_id", "supplier_id", "ordered_on", "units_ordered")
        .agg(
            F.min("received_on").alias("first_on"),
            F.coalesce(F.sum("units_accepted"), F.lit(0)).alias("accepted"),
            F.coalesce(F.sum(in_time), F.lit(0)).alias("accepted_in_time"),
        )
    )
    in_full = (F.col("accepted_in_time") >= F.col("units_ordered")).cast("int")
    filled = F.least("accepted", F.col("units_ordered").cast("long"))
    return per_order.groupBy(supplier_code().alias("supplier_id")).agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.col("first_on").isNull()).alias("undelivered_orders"),
        (100 * F.sum(in_full) / F.count("*")).alias("on_time_in_full_pct"),
        (100 * F.sum(filled) / F.sum("units_ordered")).alias("fill_rate_pct"),
        F.avg(F.datediff("first_on", "ordered_on")).alias("avg_lead_days"),
    )


def stock_age_by_delivery(readings: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """The deliveries that each store's latest stock of a product comes from, and how old they are.

    Older goods sell first, so stock is traced to the newest deliveries up to its count.
    What no delivery explains is one more row without a date.  The count joins its
    deliveries as a last entry on the same line, so running totals do all of the tracing.
    """
    place = ["store_id", "product_id"]
    latest = F.max(F.struct("date", (-F.col("inventory_level").cast("long")).alias("below")))
    counts = readings.where(F.col("inventory_level").isNotNull()).groupBy(*place).agg(latest.alias("last"))
    stock = counts.select(*place, F.col("last.date").alias("counted_on"), (-F.col("last.below")).alias("stock")).where("stock > 0")
    placed = orders.select("po_id", *[clean_code(c).alias(c) for c in place]).dropna(subset=place)
    arrived = (
        placed.join(deliveries(receipts), "po_id")
        .groupBy(*place, "received_on")
        .agg(F.sum("units_accepted").cast("long").alias("accepted"))
    )
    whole = Window.partitionBy(*place)
    newer = whole.orderBy(F.col("received_on").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    line = (
        arrived.unionByName(stock.withColumn("accepted", F.col("stock")), allowMissingColumns=True)
        .withColumns({"counted_on": F.max("counted_on").over(whole), "stock": F.max("stock").over(whole)})
        .where(F.col("received_on").isNull() | (F.col("received_on") <= F.col("counted_on")))
    )
    untraced = F.col("stock") - F.coalesce(F.sum("accepted").over(newer), F.lit(0))
    return (
        line.withColumn("units", F.least("accepted", untraced))
        .where("units > 0")
        .select(*place, "received_on", "counted_on", "units", F.datediff("counted_on", "received_on").alias("age_days"))
    )


def late_delivery_stockouts(readings: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Late orders with the dates on which their store was out of the product while it waited.

    The wait ends with the next delivery of the product to the store, from any order.
    Stockouts, deliveries and late orders of a store and product are put on one line of
    dates; running counts from the newest date backwards then tell how many stockouts
    follow each date, and their differences count those within a wait.
    """
    place = ["store_id", "product_id"]
    placed = orders.select(
        "po_id", supplier_code().alias("supplier_id"), *[clean_code(c).alias(c) for c in place], "promised_on"
    ).dropna(subset=place)
    arrived = placed.join(deliveries(receipts).select("po_id", "received_on"), "po_id", "left")
    own_first = arrived.groupBy("po_id", "supplier_id", *place, "promised_on").agg(F.min("received_on").alias("first_on"))
    late = own_first.where(
        F.col("promised_on").isNotNull() & (F.col("first_on").isNull() | (F.col("first_on") > F.col("promised_on")))
    )
    # Readings above 0 can't make a lowest level of 0, so they needn't be grouped.
    empty = readings.where("inventory_level <= 0")
    out_of_stock = empty.groupBy(*place, "date").agg(F.min("inventory_level").alias("lowest")).where("lowest = 0")

    line = (
        out_of_stock.select(*place, "date", F.lit(1).alias("out"))
        .unionByName(
            arrived.where(F.col("received_on").isNotNull())
            .select(*place, F.col("received_on").alias("date"), F.col("received_on").alias("delivery"))
            .distinct(),
            allowMissingColumns=True,
        )
        .unionByName(
            late.select(*place, F.col("promised_on").alias("date"), "po_id", "supplier_id"), allowMissingColumns=True
        )
        .withColumn("day", F.unix_date("date"))
    )
    backwards = Window.partitionBy(*place).orderBy(F.col("day").desc())
    after = backwards.rangeBetween(Window.unboundedPreceding, -1)
    from_here = backwards.rangeBetween(Window.unboundedPreceding, 0)
    counted = line.withColumns({"out_from_here": F.count("out").over(from_here), "out_after": F.count("out").over(after)})
    next_delivery = F.min(F.when(F.col("delivery").isNotNull(), F.struct("delivery", "out_from_here"))).over(after)
    waits = counted.withColumn("next", next_delivery).where(F.col("po_id").isNotNull())
    return waits.select(
        "po_id",
        "supplier_id",
        *place,
        F.col("date").alias("promised_on"),
        F.col("next.delivery").alias("next_delivery_on"),
        (F.col("out_after") - F.coalesce("next.out_from_here", F.lit(0))).alias("stockout_dates"),
    ).where("stockout_dates > 0")
