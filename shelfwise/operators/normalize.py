"""Silver dimensions and facts derived from usable readings.

Dimensions are deduplicated with top-1-per-key windows or grouped
aggregates, both of which Spark pre-reduces on the map side before the
shuffle, so a product holding a large share of all rows costs no more than
any other.  Facts keep one row per usable reading and get dense ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import dense_ids


def _first_record() -> Window:
    return Window.partitionBy("product_id").orderBy(
        F.col("date").asc(),
        F.col("category").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("seasonality").asc_nulls_first(),
    )


def first_dates(readings: DataFrame) -> DataFrame:
    """The first date on which a product was recorded with each set of attributes."""
    return readings.groupBy("product_id", "category", "price", "seasonality").agg(F.min("date").alias("date"))


def dim_products(readings: DataFrame) -> DataFrame:
    """One row per product, with the attributes of its earliest reading.

    Ties on the earliest date go to the smallest category, then price, then
    seasonality, NULL first; later records never change a product.  Readings are first
    reduced to the first date of each set of attributes with a hash aggregate, so only
    the few sets that a product has had are sorted.
    """
    return (
        first_dates(readings)
        .withColumn("_rn", F.row_number().over(_first_record()))
        .where(F.col("_rn") == 1)
        .select("product_id", "category", "price", "seasonality")
    )


def dim_stores(readings: DataFrame) -> DataFrame:
    """Distinct (store_id, region) pairs; one store may appear in several regions."""
    return readings.select("store_id", "region").distinct()


def dim_weather(readings: DataFrame) -> DataFrame:
    """One condition per store, region and date: the smallest, NULL before every value.

    Readings are first reduced to their distinct conditions per key with a
    hash aggregate (every product of a store-day usually reports the same
    weather), so choosing the smallest text only sorts that reduced set.
    """
    conditions = readings.select("store_id", "region", "date", "weather_condition").distinct()
    return (
        conditions.groupBy("store_id", "region", "date")
        .agg(
            F.bool_or(F.col("weather_condition").isNull()).alias("_any_null"),
            F.min("weather_condition").alias("_smallest"),
        )
        .select(
            "store_id",
            "region",
            "date",
            F.when(~F.col("_any_null"), F.col("_smallest")).alias("condition"),
        )
    )


def inventory_rows(readings: DataFrame, *lead: str) -> DataFrame:
    return readings.select(*lead, "store_id", "region", "product_id", "date", "inventory_level")


def sales_rows(readings: DataFrame, *lead: str) -> DataFrame:
    """Sales columns of each reading; the promotion flag is true only when delivered as true."""
    return readings.select(
        *lead,
        "store_id",
        "region",
        "product_id",
        "date",
        "units_sold",
        "discount",
        F.coalesce(F.col("holiday_promotion"), F.lit(False)).alias("holiday_promotion"),
        "competitor_pricing",
    )


def order_rows(readings: DataFrame, *lead: str) -> DataFrame:
    return readings.select(*lead, "store_id", "region", "product_id", "date", "units_ordered")


def forecast_rows(readings: DataFrame, *lead: str) -> DataFrame:
    """The supplied demand forecast of each reading, copied unchanged; no model is fitted."""
    return readings.select(*lead, "store_id", "region", "product_id", "date", "demand_forecast")


def fact_inventory(readings: DataFrame) -> DataFrame:
    return dense_ids(inventory_rows(readings), "inventory_id")


def fact_sales(readings: DataFrame) -> DataFrame:
    return dense_ids(sales_rows(readings), "sale_id")


def fact_orders(readings: DataFrame) -> DataFrame:
    return dense_ids(order_rows(readings), "order_id")


def fact_forecasts(readings: DataFrame) -> DataFrame:
    return dense_ids(forecast_rows(readings), "forecast_id")


# Columns whose order fixes the identity column of the inventory table (NULL first).
INVENTORY_ID_ORDER = ["date", "store_id", "region", "product_id", "inventory_level"]


def surrogate_keys(readings: DataFrame) -> DataFrame:
    """Inventory readings numbered 1..N by date, store, region, product and level.

    The ids are dense and do not depend on how the input is split.
    """
    order = [F.col(c).asc_nulls_first() for c in INVENTORY_ID_ORDER]
    return dense_ids(inventory_rows(readings), "inventory_id", order)
