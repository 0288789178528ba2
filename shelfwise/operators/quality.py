"""Data-quality audits of the landed records and delivered files.

Key audits stand in for the primary and foreign keys that Parquet tables do
not enforce; feed audits check the delivered files themselves.  Every audit
aggregates first, so a hot key costs one map-side partial row per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import clean_code
from shelfwise.functions.csv_fields import clean_line, field_count, parse_failure, split_fields
from shelfwise.schemas import DECLARED_WIDTHS, FEED_COLUMNS, FEED_FIELDS, SERIES


def duplicate_products(feed: DataFrame) -> DataFrame:
    """Product codes on several landed records, with the number of attribute variants."""
    return (
        feed.withColumn("product_id", clean_code("product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("category", "price", "seasonality")).alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )


def store_region_conflicts(feed: DataFrame) -> DataFrame:
    """Store codes recorded under more than one region (a warning; such stores are legal)."""
    return (
        feed.withColumn("store_id", clean_code("store_id"))
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count_distinct("region").alias("n_regions"))
        .where(F.col("n_regions") > 1)
    )


def primary_key_violations(feed: DataFrame) -> DataFrame:
    """Values of the product and weather keys that repeat or are incomplete before deduplication."""
    keyed = feed.select(
        clean_code("product_id").alias("product_id"),
        clean_code("store_id").alias("store_id"),
        "region",
        "date",
    )
    products = (
        keyed.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | F.col("product_id").isNull())
        .select(
            F.lit("products").alias("key_name"),
            "product_id",
            F.lit(None).cast("string").alias("store_id"),
            F.lit(None).cast("string").alias("region"),
            F.lit(None).cast("date").alias("date"),
            "n_rows",
        )
    )
    incomplete = F.col("store_id").isNull() | F.col("region").isNull() | F.col("date").isNull()
    weather = (
        keyed.groupBy("store_id", "region", "date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | incomplete)
        .select(
            F.lit("weather").alias("key_name"),
            F.lit(None).cast("string").alias("product_id"),
            "store_id",
            "region",
            "date",
            "n_rows",
        )
    )
    return products.unionByName(weather)


def foreign_key_orphans(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Store codes of landed records that match no store delivering files.

    Records are counted per code before the anti-join, so the join sees one
    row per distinct code.
    """
    child = (
        feed.select(clean_code("store_id").alias("store_id"))
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = batches.select("store_id").distinct()
    return child.join(parents, "store_id", "left_anti")


def duplicate_records(feed: DataFrame) -> DataFrame:
    """Records whose 15 fields occur on several rows, with copies and distinct files.

    Equal records are brought together once; both counts then need no other shuffle.
    """
    return (
        feed.select(*FEED_COLUMNS, "batch_id")
        .repartition(*FEED_COLUMNS)
        .groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("batch_id").alias("n_batches"))
        .where(F.col("n_copies") >= 2)
    )


def late_arrivals(feed: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Records that arrived more than ``max_delay_days`` after their business date."""
    delay = F.datediff(F.to_date("received_at"), F.col("date"))
    return feed.where(F.col("date").isNotNull() & (delay > max_delay_days)).select(
        "date",
        F.trim("store_id").alias("store_id"),
        "region",
        F.trim("product_id").alias("product_id"),
        "batch_id",
        "received_at",
        delay.alias("delay_days"),
    )


def resent_batch_detection(batches: DataFrame) -> DataFrame:
    """Files delivered more than once (same name and store), with first and last arrival."""
    return (
        batches.groupBy("file_name", "store_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min(F.struct("received_at", "batch_id")).alias("_first"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_deliveries") >= 2)
        .select(
            "file_name",
            "store_id",
            "n_deliveries",
            F.col("_first.batch_id").alias("first_batch_id"),
            F.col("_first.received_at").alias("first_received_at"),
            "last_received_at",
        )
    )


def batch_reconciliation(batches: DataFrame, feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose declared row count is missing or differs from the data rows received."""
    landed = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    text = clean_line(F.col("line"), F.col("line_no"))
    delivered = (
        lines.where((F.col("line_no") != 1) & (text != ""))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    actual = landed.unionByName(delivered).groupBy("batch_id").agg(F.sum("n").alias("actual_rows"))
    out = batches.join(actual, "batch_id", "left").withColumn(
        "actual_rows", F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    )
    return out.where(
        F.col("declared_rows").isNull() | (F.col("declared_rows") != F.col("actual_rows"))
    ).select(
        "batch_id",
        "file_name",
        "kind",
        "declared_rows",
        "actual_rows",
        (F.col("actual_rows") - F.col("declared_rows")).alias("difference"),
    )


def type_violations(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per input column, values that exceed the declared width or do not parse as the declared type.

    Typed records can only break widths; delivered text lines with exactly 15
    fields can break both.  Each source is reduced to one row of 15 counts
    before the two are added, so the result always has 15 rows.
    """

    def too_long(c, name):
        width = DECLARED_WIDTHS.get(name)
        return c.isNotNull() & (F.length(c) > width) if width else F.lit(False)

    typed_counts = feed.agg(
        *[F.count_if(too_long(F.col(name), name)).alias(name) for name in FEED_COLUMNS]
    )
    text = clean_line(F.col("line"), F.col("line_no"))
    fields = (
        lines.where((F.col("line_no") != 1) & (text != ""))
        .withColumn("_text", text)
        .where(field_count(F.col("_text")) == 15)
        .withColumn("_raw", split_fields(F.col("_text")))
    )
    text_counts = fields.agg(
        *[
            F.count_if(too_long(F.col(f"_raw.{name}"), name) | parse_failure(F.col(f"_raw.{name}"), dtype)).alias(
                name
            )
            for name, dtype in FEED_FIELDS
        ]
    )
    stacked = typed_counts.unionByName(text_counts).agg(*[F.sum(n).alias(n) for n in FEED_COLUMNS])
    pairs = ", ".join(f"{i}, '{n}', `{n}`" for i, n in enumerate(FEED_COLUMNS))
    return (
        stacked.selectExpr(f"stack({len(FEED_COLUMNS)}, {pairs}) as (ordinal, column_name, n_rows)")
        .orderBy("ordinal")
        .select("column_name", F.col("n_rows").cast("long").alias("n_rows"))
    )


@F.pandas_udf(T.StringType())
def _normal_form(values: pd.Series) -> pd.Series:
    """Unicode NFC, edge white space removed, lower case; lower case can need composing again."""
    return values.str.normalize("NFC").str.strip().str.lower().str.normalize("NFC")


def text_variant_audit(feed: DataFrame) -> DataFrame:
    """Codes and labels that differ only in case, edge spaces or Unicode composition.

    Rows are first reduced to distinct raw values per column, so the
    normalising function runs once per distinct value, not once per row.
    """
    columns = ["store_id", "product_id", "region", "category"]
    values = (
        feed.unpivot([], columns, "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        values.withColumn("normalized_value", _normal_form("raw_value"))
        .groupBy("column_name", "normalized_value")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_variants") >= 2)
    )


def reading_anomalies(readings: DataFrame, max_z: float = 4.0, max_stock: int = 1_000_000) -> DataFrame:
    """Negative or implausible stock counts and sales spikes, one row per reading and reason.

    A spike is more than ``max_z`` sample standard deviations above the
    series' mean units sold.  Series statistics are aggregated, then joined
    back to the readings; adaptive execution picks the join by measured size and
    splits skewed partitions.
    """
    stats = readings.groupBy(*SERIES).agg(F.avg("units_sold").alias("_mu"), F.stddev_samp("units_sold").alias("_sd"))
    z = (F.col("units_sold") - F.col("_mu")) / F.col("_sd")
    spike = F.col("units_sold").isNotNull() & (F.col("_sd") > 0) & (z > max_z)
    reasons = F.filter(
        F.array(
            F.when(F.col("inventory_level") < 0, F.lit("negative_stock")),
            F.when(F.col("inventory_level") > max_stock, F.lit("implausible_stock")),
            F.when(spike, F.lit("sales_spike")),
        ),
        lambda r: r.isNotNull(),
    )
    flagged = (
        readings.select(*SERIES, "date", "inventory_level", "units_sold")
        .join(stats, SERIES, "inner")
        .withColumn("_z", F.when(F.col("_sd") > 0, z))
        .withColumn("_reasons", reasons)
        .where(F.size("_reasons") > 0)
    )
    return flagged.select(
        *SERIES,
        "date",
        "inventory_level",
        "units_sold",
        F.explode("_reasons").alias("reason"),
        "_z",
    ).select(
        *SERIES,
        "date",
        "inventory_level",
        "units_sold",
        "reason",
        F.when(F.col("reason") == "sales_spike", F.col("_z")).alias("z"),
    )


def product_price_history(readings: DataFrame) -> DataFrame:
    """Slowly changing shelf price per product: one row per run of dates at one daily price.

    The daily price is the lowest price of the product's readings that day,
    so the per-product window only sees one row per date.
    """
    daily = (
        readings.where(F.col("price").isNotNull())
        .groupBy("product_id", "date")
        .agg(F.min("price").alias("price"))
    )
    by_date = Window.partitionBy("product_id").orderBy("date")
    changes = daily.withColumn(
        "_new", F.coalesce(F.lag("price").over(by_date) != F.col("price"), F.lit(True)).cast("int")
    ).withColumn("_version", F.sum("_new").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    versions = changes.groupBy("product_id", "_version").agg(
        F.first("price").alias("price"), F.min("date").alias("valid_from"), F.max("date").alias("valid_to")
    )
    last = F.max("_version").over(Window.partitionBy("product_id"))
    return versions.withColumn("is_current", F.col("_version") == last).select(
        "product_id", "price", "valid_from", "valid_to", "is_current"
    )
