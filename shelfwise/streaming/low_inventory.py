"""Keep the low-inventory alert current as stock records arrive.

The alert depends on every series' latest reading, on daily sales inside the
31-date window that ends at the latest date received over all series, and on
each product's earliest record.  Each micro-batch merges its records into
three small state tables and republishes the alert table:

* ``latest``  one row per series: its latest date and lowest level that day;
* ``daily``   one row per series and date inside the current window:
              rows, sum and count of known units sold;
* ``origin``  one row per product: the attributes of its earliest record.

All merges are associative, so late records fold in correctly, and ``daily``
only keeps dates that can still fall inside a window (the window end never
moves backwards).  State size is bounded by series x 31 dates plus products,
not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import round_half_away, safe_ratio
from shelfwise.operators.normalize import first_dates
from shelfwise.operators.readings import usable_readings, with_category
from shelfwise.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRICE,
    SERIES,
    SERIES_FIELDS,
    STOCK_FEED_SCHEMA,
    STRING,
    struct,
)
from shelfwise.sources import committed
from shelfwise.streaming.epochs import commit_epoch, epoch_entries, state_before

LATEST = struct(*SERIES_FIELDS, ("date", DATE), ("inventory_level", INT))
DAILY = struct(*SERIES_FIELDS, ("date", DATE), ("n", LONG), ("units_sum", LONG), ("units_cnt", LONG))
ORIGIN = struct(("product_id", STRING), ("date", DATE), ("category", STRING), ("price", PRICE), ("seasonality", STRING))
ALERTS = struct(
    *SERIES_FIELDS,
    ("category", STRING),
    ("inventory_level", INT),
    ("reorder_point", DOUBLE),
    ("inventory_date", DATE),
)


def _top1(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _latest(levels: DataFrame) -> DataFrame:
    """The latest date of every series and its lowest level, NULL last.

    Date and level are compared as one number, which a hash aggregate can keep: the
    day above bit 33, below it 2^31 less the level, or 0 without a level.
    """
    low = F.coalesce(F.lit(1 << 31) - F.col("inventory_level"), F.lit(0))
    place = F.shiftleft(F.unix_date("date").cast("long"), 33) + low
    kept = F.col("_place").bitwiseAND((1 << 33) - 1)
    return levels.groupBy(*SERIES).agg(F.max(place).alias("_place")).select(
        *SERIES,
        F.date_from_unix_date(F.shiftright("_place", 33).cast("int")).alias("date"),
        F.when(kept > 0, F.lit(1 << 31) - kept).cast("int").alias("inventory_level"),
    )


def merge_state(
    prev_latest: DataFrame,
    prev_daily: DataFrame,
    prev_origin: DataFrame,
    readings: DataFrame,
    window_end: dt.date | None,
    lookback_days: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold new usable readings into the three state tables."""
    latest = _latest(prev_latest.unionByName(readings.select(*LATEST.fieldNames())))
    new_daily = readings.groupBy(*SERIES, "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("units_sold").cast("long").alias("units_sum"),
        F.count("units_sold").alias("units_cnt"),
    )
    daily = prev_daily.unionByName(new_daily).groupBy(*SERIES, "date").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("units_sum").cast("long").alias("units_sum"),
        F.sum("units_cnt").cast("long").alias("units_cnt"),
    )
    if window_end is not None:
        daily = daily.where(F.col("date") >= F.date_sub(F.lit(window_end), lookback_days))
    origin = _top1(
        prev_origin.unionByName(first_dates(readings)),
        ["product_id"],
        [
            F.col("date").asc(),
            F.col("category").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
            F.col("seasonality").asc_nulls_first(),
        ],
    )
    return latest, daily, origin


def alerts_from_state(
    latest: DataFrame, daily: DataFrame, origin: DataFrame, lead_time_days: int = 7
) -> DataFrame:
    """The low-inventory alert computed from the state tables."""
    rates = daily.groupBy(*SERIES).agg(
        safe_ratio(F.sum("units_sum"), F.sum("units_cnt")).alias("avg_daily_sales")
    )
    reorder = round_half_away(F.col("avg_daily_sales") * lead_time_days, 0)
    flagged = (
        latest.join(rates, SERIES, "inner")
        .withColumn("reorder_point", reorder)
        .where(F.col("inventory_level") < F.col("reorder_point"))
        .withColumnRenamed("date", "inventory_date")
    )
    return with_category(flagged, origin.select("product_id", "category")).select(*ALERTS.fieldNames())


def start(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lookback_days: int = 30,
    lead_time_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    records = spark.readStream.schema(STOCK_FEED_SCHEMA).parquet(landing_dir)

    def refresh(micro: DataFrame, epoch: int) -> None:
        session = micro.sparkSession
        prev = state_before(session, out_dir, epoch)
        tokens = [prev[0]] if prev else []
        prev_end = prev[1].get("window_end") if prev else None

        def state(name: str, schema: T.StructType) -> DataFrame:
            return committed.read_parts(session, f"{out_dir}/{name}", tokens, schema)

        readings = usable_readings(micro)
        batch_end = readings.agg(F.max("date")).first()[0]
        ends = [d for d in [prev_end and dt.date.fromisoformat(prev_end), batch_end] if d is not None]
        window_end = max(ends) if ends else None
        latest, daily, origin = merge_state(
            state("latest", LATEST), state("daily", DAILY), state("origin", ORIGIN), readings, window_end, lookback_days
        )
        token = committed.fresh_token()
        for name, df in [("latest", latest), ("daily", daily), ("origin", origin)]:
            committed.write_part(df, f"{out_dir}/{name}", token)
        written = {name: session.read.parquet(f"{out_dir}/{name}/part={token}") for name in ["latest", "daily", "origin"]}
        alerts = alerts_from_state(written["latest"], written["daily"], written["origin"], lead_time_days)
        committed.write_part(alerts, f"{out_dir}/alerts", token)
        commit_epoch(session, out_dir, token, epoch, window_end=window_end.isoformat() if window_end else None)

    writer = records.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert table as of the last committed micro-batch."""
    entries = epoch_entries(spark, out_dir)
    if not entries:
        return spark.createDataFrame([], ALERTS)
    token = entries[max(entries)][0]
    return committed.read_parts(spark, f"{out_dir}/alerts", [token], ALERTS).orderBy(
        F.col("inventory_level").asc_nulls_first()
    )
