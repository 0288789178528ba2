"""What customers buy instead of a product that has run out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.readings import with_category
from shelfwise.schemas import FEED_COLUMNS


def stockout_substitution(readings: DataFrame, products: DataFrame) -> DataFrame:
    """How much more of one product sells while another of its category is out of stock.

    Sales are measured against the store's own usual sales of the substitute, and then
    against the stores that still had the missing product on the same date, so a season or a
    holiday that lifts both doesn't pass for substitution.  Returns product_id,
    substitute_id, n_gaps (stores and dates out of stock), lift_pct and std_error_pct.

    Products meet within one store, date and category only.  What a store contributes to a
    pair is bounded by its dates, and what a date contributes by the stores that ran out.
    The pairs are made and measured where the store's category already is, so only their
    indexes move on.
    """
    daily = (
        readings.select(*FEED_COLUMNS)
        .repartition("store_id", "product_id")
        .distinct()
        .groupBy("store_id", "product_id", "date")
        .agg(F.min("inventory_level").alias("stock"), F.sum("units_sold").alias("units"))
        .where("stock >= 0")
    )
    goods = with_category(daily, products).where(F.col("category").isNotNull())
    shelves = (
        goods.repartition("store_id", "category")
        .groupBy("store_id", "category", "date")
        .agg(F.collect_list(F.struct("product_id", "stock", "units")).alias("goods"))
    )
    bought = F.filter("goods", lambda item: (item.stock > 0) & item.units.isNotNull())
    missed = shelves.select("store_id", "category", "date", F.explode("goods").alias("missed"), bought.alias("bought"))
    met = missed.select(
        "store_id",
        "category",
        "date",
        F.col("missed.product_id").alias("product_id"),
        (F.col("missed.stock") == 0).alias("gap"),
        F.inline("bought").alias("substitute_id", "_", "units"),
    )
    pair = ["product_id", "substitute_id"]
    in_store = (
        met.where("product_id <> substitute_id")
        .groupBy("store_id", "category", *pair)
        .agg(F.avg(F.when(~F.col("gap"), F.col("units"))).alias("usual"), F.collect_list(F.struct("date", "gap", "units")).alias("days"))
        .where("usual > 0")
    )
    index = F.col("units") / F.col("usual")
    on_date = (
        in_store.select(*pair, "usual", F.inline("days"))
        .groupBy(*pair, "date")
        .agg(F.avg(F.when(~F.col("gap"), index)).alias("elsewhere"), F.collect_list(F.when(F.col("gap"), index)).alias("gaps"))
        .where(F.col("elsewhere").isNotNull())
    )
    lifts = on_date.select(*pair, "elsewhere", F.explode("gaps").alias("here")).withColumn("lift", F.col("here") - F.col("elsewhere"))
    return lifts.groupBy(*pair).agg(
        F.count("*").alias("n_gaps"),
        (100 * F.avg("lift")).alias("lift_pct"),
        (100 * F.stddev_samp("lift") / F.sqrt(F.count("*"))).alias("std_error_pct"),
    )
