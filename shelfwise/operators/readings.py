"""Usable readings: the landed records every silver table and report starts from.

A landed record is usable when its date, store, region and product are all
present, after the store and product codes are trimmed of spaces.  Region is
kept exactly as delivered, so ``North`` and ``north`` are different regions.
Repeated records are kept: facts are bags, not sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import clean_code
from shelfwise.schemas import STOCK_FEED_COLUMNS

KEY_CHECK_ORDER = ["date", "store_id", "region", "product_id"]


def usable_readings(feed: DataFrame, region_collation: str | None = None) -> DataFrame:
    """Records with a complete key, with trimmed store and product codes.

    Keeps every other column of ``feed``.  The NOT NULL conditions on date and
    region reach the Parquet scan as pushed filters.  Regions compare exactly
    by default; ``region_collation`` (for example ``"UTF8_LCASE_RTRIM"``,
    which ignores case and trailing spaces) makes every grouping and join on
    region use that collation instead.
    """
    readings = (
        feed.where(F.col("date").isNotNull() & F.col("region").isNotNull())
        .withColumn("store_id", clean_code("store_id"))
        .withColumn("product_id", clean_code("product_id"))
        .where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    )
    if region_collation:
        readings = readings.withColumn("region", F.collate("region", region_collation))
    return readings


def missing_key_reason():
    """Name of the first missing key part of a landed record, or NULL."""
    checks = {
        "date": F.col("date").isNull(),
        "store_id": clean_code("store_id").isNull(),
        "region": F.col("region").isNull(),
        "product_id": clean_code("product_id").isNull(),
    }
    expr = None
    for name in reversed(KEY_CHECK_ORDER):
        expr = F.when(checks[name], F.lit(name)) if expr is None else F.when(checks[name], F.lit(name)).otherwise(expr)
    return expr


def null_key_quarantine(feed: DataFrame) -> DataFrame:
    """Landed records with a missing key part, unchanged, plus the failing check."""
    return (
        feed.select(*STOCK_FEED_COLUMNS)
        .withColumn("reason", missing_key_reason())
        .where(F.col("reason").isNotNull())
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product dimension's category, never the record's own.

    The product dimension has one row per product; the join lets adaptive
    execution broadcast it when its measured size allows and fall back to a
    shuffle join (with skew splitting) when it does not.
    """
    return df.drop("category").join(products.select("product_id", "category"), "product_id", "left")
