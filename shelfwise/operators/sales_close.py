"""Monthly sales figures that never change once their month is closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import month_text
from shelfwise.operators.readings import usable_readings
from shelfwise.schemas import FEED_COLUMNS

POSTINGS_SCHEMA = (
    "store_id string, region string, sales_month string, posting_month string, "
    "n_records long, units_sold long, revenue decimal(38,2)"
)


def earliest_open_month(moment: str | Column, grace_days: int = 5) -> Column:
    """The earliest month still open at ``moment``: a month closes ``grace_days`` days after its end."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return month_text(F.date_sub(moment.cast("date"), grace_days))


def monthly_sales_postings(feed: DataFrame, grace_days: int = 5) -> DataFrame:
    """Sales per store, region and month, by the month whose figures they are posted to.

    A record belongs to its own month if it arrives before that month closes, otherwise to
    the earliest month open at its arrival.  Landed rows that agree in all fields
    are one record, which arrives with the first of them.
    """
    records = feed.groupBy(*FEED_COLUMNS).agg(F.min("received_at").alias("received_at"))
    sales_month = month_text("date")
    posted = usable_readings(records).select(
        "store_id",
        "region",
        sales_month.alias("sales_month"),
        F.greatest(sales_month, earliest_open_month("received_at", grace_days)).alias("posting_month"),
        "units_sold",
        (F.col("units_sold") * F.col("price")).alias("revenue"),
    )
    return posted.groupBy("store_id", "region", "sales_month", "posting_month").agg(
        F.count("*").alias("n_records"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
