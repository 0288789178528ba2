"""Stock-level reports: historical sums, per-reading listings and latest or as-of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.readings import with_category
from shelfwise.schemas import FEED_COLUMNS, SERIES


def _latest_first() -> Window:
    return Window.partitionBy(*SERIES).orderBy(F.col("date").desc(), F.col("inventory_level").asc_nulls_last())


def stock_by_product(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of every historical reading per product (not stock on hand), largest first.

    Aggregating before the join keeps the join input at one row per product.
    """
    totals = readings.groupBy("product_id").agg(F.sum("inventory_level").cast("long").alias("total_stock"))
    return (
        with_category(totals, products)
        .select("product_id", "category", "total_stock")
        .orderBy(F.col("total_stock").desc_nulls_last())
    )


def stock_by_region(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of every historical reading per region and product."""
    totals = readings.groupBy("region", "product_id").agg(
        F.sum("inventory_level").cast("long").alias("regional_stock")
    )
    return (
        with_category(totals, products)
        .select("region", "product_id", "category", "regional_stock")
        .orderBy(F.col("region").asc_nulls_first(), F.col("regional_stock").desc_nulls_last())
    )


def stock_by_store(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Every reading with its product's category, by store and product, newest first."""
    return (
        with_category(readings, products)
        .select("store_id", "region", "product_id", "category", "date", "inventory_level")
        .orderBy(
            F.col("store_id").asc_nulls_first(),
            F.col("product_id").asc_nulls_first(),
            F.col("date").desc_nulls_last(),
        )
    )


def latest_inventory(readings: DataFrame) -> DataFrame:
    """The most recent reading of every series; same-day ties go to the lowest level, NULL last.

    The filter on the row number lets Spark insert a partial per-group limit
    before the shuffle, so each map task sends at most one row per series.
    """
    return (
        readings.select(*SERIES, "date", "inventory_level")
        .withColumn("_rn", F.row_number().over(_latest_first()))
        .where(F.col("_rn") == 1)
        .select(*SERIES, "inventory_level", "date")
    )


def daily_store_totals(readings: DataFrame) -> DataFrame:
    """Per store, region and date: products counted, rows, sums of sales, orders and stock, stockouts.

    Two grouping steps (product, then store) replace the distinct aggregates.
    """
    per_product = readings.groupBy("store_id", "region", "date", "product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_ordered").alias("units_ordered"),
        F.sum("inventory_level").alias("stock_total"),
        F.bool_or(F.col("inventory_level") == 0).alias("_out"),
    )
    return per_product.groupBy("store_id", "region", "date").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("units_ordered").cast("long").alias("units_ordered"),
        F.sum("stock_total").cast("long").alias("stock_total"),
        F.count_if(F.coalesce(F.col("_out"), F.lit(False))).alias("stockout_products"),
    )


def category_region_rollup(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Stock, sales and stockout totals by region and category with all subtotals.

    Readings are first reduced to one row per region and product, then the
    category is attached and ``cube`` produces the four grouping levels.
    """
    per_product = readings.groupBy("region", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("units_sold").alias("sold"),
        F.sum("inventory_level").alias("stock"),
        F.count_if(F.col("inventory_level") == 0).alias("outs"),
    )
    cubed = (
        with_category(per_product, products)
        .cube("region", "category")
        .agg(
            F.grouping_id("region", "category").alias("_gid"),
            F.sum("n").cast("long").alias("n_readings"),
            F.sum("sold").cast("long").alias("units_sold"),
            F.sum("stock").cast("long").alias("stock_sum"),
            F.sum("outs").cast("long").alias("stockout_readings"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "region_category")
        .when(F.col("_gid") == 1, "region")
        .when(F.col("_gid") == 2, "category")
        .otherwise("all")
    )
    return cubed.select(
        level.alias("level"),
        "region",
        "category",
        "n_readings",
        "units_sold",
        "stock_sum",
        "stockout_readings",
    )


def series_coverage(readings: DataFrame) -> DataFrame:
    """Span, dates present, missing dates and extra same-day readings per series."""
    per_date = readings.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_date.groupBy(*SERIES)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("n_dates"),
            F.sum("n").cast("long").alias("n_rows"),
        )
        .withColumn(
            "missing_dates",
            (F.datediff("last_date", "first_date") + 1).cast("long") - F.col("n_dates"),
        )
        .withColumn("extra_rows", F.col("n_rows") - F.col("n_dates"))
    )


def stockout_episodes(readings: DataFrame) -> DataFrame:
    """Runs of consecutive recorded dates at zero stock, per series.

    A recorded date has at least one non-NULL level and is out when its
    lowest level is 0.  Runs are found with the difference of two row numbers
    over the series' recorded dates (gaps in the calendar do not break a run).
    """
    daily = (
        readings.where(F.col("inventory_level").isNotNull())
        .groupBy(*SERIES, "date")
        .agg(F.min("inventory_level").alias("low"))
    )
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    by_state = Window.partitionBy(*SERIES, "_out").orderBy("date")
    runs = (
        daily.withColumn("_out", F.col("low") == 0)
        .withColumn("_run", F.row_number().over(by_date) - F.row_number().over(by_state))
        .where(F.col("_out"))
    )
    return (
        runs.groupBy(*SERIES, "_run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_dates"))
        .withColumn("duration_days", F.datediff("end_date", "start_date") + 1)
        .select(*SERIES, "start_date", "end_date", "n_dates", "duration_days")
    )


def stock_asof_month_end(readings: DataFrame, through: str = "2024-12-31") -> DataFrame:
    """Stock of every series at each month end, from its latest reading on or before that day.

    Each series is reduced to its last reading per month first; the months
    from its first reading through ``through`` are generated per series and
    the last known reading is carried forward over the months without one.  A
    series first read after ``through`` has no rows.
    """
    month_last = Window.partitionBy(*SERIES, "_month").orderBy(
        F.col("date").desc(), F.col("inventory_level").asc_nulls_last()
    )
    per_month = (
        readings.select(*SERIES, "date", "inventory_level")
        .withColumn("_month", F.trunc("date", "month"))
        .withColumn("_rn", F.row_number().over(month_last))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    months = (
        per_month.groupBy(*SERIES)
        .agg(F.min("_month").alias("_first"))
        .where(F.col("_first") <= F.lit(through).cast("date"))
        .select(
            *SERIES,
            F.explode(
                F.sequence(F.col("_first"), F.trunc(F.lit(through).cast("date"), "month"), F.expr("interval 1 month"))
            ).alias("_month"),
        )
    )
    carried = Window.partitionBy(*SERIES).orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    # A month without its own reading yields a NULL struct, which ignorenulls skips.
    joined = months.join(per_month, [*SERIES, "_month"], "left").withColumn(
        "_reading",
        F.last(
            F.when(F.col("date").isNotNull(), F.struct("date", "inventory_level")), ignorenulls=True
        ).over(carried),
    )
    return joined.select(
        *SERIES,
        F.last_day("_month").alias("month_end"),
        F.col("_reading.inventory_level").alias("inventory_level"),
        F.col("_reading.date").alias("reading_date"),
        F.datediff(F.last_day("_month"), F.col("_reading.date")).alias("days_stale"),
    )


def store_region_history(readings: DataFrame) -> DataFrame:
    """Regions each store reported under, with first and last dates and whether it is current."""
    spans = readings.groupBy("store_id", "region").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    store_last = F.max("last_date").over(Window.partitionBy("store_id"))
    return spans.withColumn("is_latest", F.col("last_date") == store_last)


def stock_reconciliation(readings: DataFrame) -> DataFrame:
    """Each day's count against the previous count plus units ordered minus units sold.

    A series' recorded dates are those with a known level (the lowest known
    level of the day, as for the latest reading).  For every recorded date
    after the first, ``expected_level = prev_level + units_ordered -
    units_sold`` with that day's summed orders and sales, and ``discrepancy =
    inventory_level - expected_level``: negative values suggest shrinkage,
    positive ones unbooked receipts.  ``gap_days`` shows how many days the
    comparison spans; movements on days without a count are not in the
    feed, so only one-day gaps are strict checks.  A record that a resent file
    repeats counts once.

    The distinct records move to their series once, where their days are summed and compared.
    """
    records = readings.select(*FEED_COLUMNS).distinct()
    by_series = records.select(*SERIES, "date", "inventory_level", "units_ordered", "units_sold").repartition(*SERIES)
    daily = by_series.groupBy(*SERIES, "date").agg(
        F.min("inventory_level").alias("inventory_level"),
        F.sum("units_ordered").cast("long").alias("units_ordered"),
        F.sum("units_sold").cast("long").alias("units_sold"),
    ).where(F.col("inventory_level").isNotNull())
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    expected = F.col("prev_level") + F.col("units_ordered") - F.col("units_sold")
    compared = (
        daily.withColumn("prev_date", F.lag("date").over(by_date))
        .withColumn("prev_level", F.lag("inventory_level").over(by_date).cast("long"))
        .where(F.col("prev_date").isNotNull())
        .withColumn("expected_level", expected)
        .withColumn("discrepancy", F.col("inventory_level") - F.col("expected_level"))
    )
    status = (
        F.when(F.col("discrepancy").isNull(), "incomplete")
        .when(F.col("discrepancy") == 0, "match")
        .when(F.col("discrepancy") < 0, "shortfall")
        .otherwise("surplus")
    )
    return compared.select(
        *SERIES,
        "date",
        "prev_date",
        F.datediff("date", "prev_date").alias("gap_days"),
        "prev_level",
        "units_ordered",
        "units_sold",
        "expected_level",
        "inventory_level",
        "discrepancy",
        status.alias("status"),
    )
