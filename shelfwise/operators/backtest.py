"""Replaying past demand under a reorder rule."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.schemas import SERIES

_SLICE = 512

_REPLAYED = "units_lost long, stockout_dates long, n_orders long, stock_total long"


def _padded(arrays: pd.Series, width: int) -> np.ndarray:
    table = np.zeros((width, len(arrays)), dtype=np.int64)
    for column, values in enumerate(arrays):
        table[: len(values), column] = values
    return table


def replay(demand: pd.Series, reorder_point: pd.Series, n_arrived: pd.Series, safety_stock: int) -> pd.DataFrame:
    """Step through the dates of many series at once, carrying each one's stock and open orders.

    ``n_arrived`` tells for each date how many of the first dates' orders are there by then.
    """
    lengths = demand.map(len).to_numpy()
    width, each = int(lengths.max()), np.arange(len(demand))
    wanted, points, arrived = (_padded(values, width) for values in (demand, reorder_point, n_arrived))
    # Row t holds the units ordered on the first t dates.
    ordered = np.zeros((width + 1, len(demand)), dtype=np.int64)
    stock = points[0] + safety_stock
    received, lost, stockouts, orders, total = (np.zeros(len(demand), dtype=np.int64) for _ in range(5))
    for t in range(width):
        live = t < lengths
        there = np.where(live, ordered[arrived[t], each], received)
        stock, received = stock + there - received, there
        served = np.minimum(stock, wanted[t])
        stock = stock - served
        position = stock + ordered[t] - received
        order = np.where(live & (position < points[t]), points[t] + safety_stock - position, 0)
        ordered[t + 1] = ordered[t] + order
        lost += wanted[t] - served
        stockouts += live & (stock == 0)
        orders += order > 0
        total += np.where(live, stock, 0)
    return pd.DataFrame({"units_lost": lost, "stockout_dates": stockouts, "n_orders": orders, "stock_total": total})


def reorder_policy_backtest(
    readings: DataFrame, lookback_days: int = 30, lead_time_days: int = 7, safety_stock: int = 10
) -> DataFrame:
    """Lost sales and stock levels that the reorder rule would have given each series.

    Known sales are the demand (negative ones count as 0), summed by date.  On every date
    orders that are ``lead_time_days`` old arrive, demand is served as far as stock
    goes, and if stock and open orders are below the reorder point, an order lifts them to
    it plus ``safety_stock``.  The reorder point is the mean of the readings in the
    ``lookback_days`` before and on the date, times the lead time, rounded half up from
    the exact fraction.  Stock starts full.

    A series has one value per date of the calendar, so its whole history fits in a row.
    """
    sold = F.greatest("units_sold", F.lit(0)).cast("long")
    daily = (
        readings.where(F.col("units_sold").isNotNull())
        .groupBy(*SERIES, "date")
        .agg(F.sum(sold).alias("demand"), F.count("*").alias("n"))
        .withColumn("day", F.unix_date("date"))
    )
    line = Window.partitionBy(*SERIES).orderBy("day")
    recent = line.rangeBetween(-lookback_days, 0)
    units, rows = F.sum("demand").over(recent), F.sum("n").over(recent)
    dated = daily.withColumns({"units": units, "rows": rows}).select(
        *SERIES,
        F.struct(
            "day",
            "demand",
            F.expr(f"(2 * {lead_time_days} * units + rows) div (2 * rows)").alias("reorder_point"),
            F.count("*").over(line.rangeBetween(Window.unboundedPreceding, -lead_time_days)).alias("n_arrived"),
        ).alias("date"),
    )
    history = dated.groupBy(*SERIES).agg(F.array_sort(F.collect_list("date")).alias("dates"))

    @F.pandas_udf(_REPLAYED)
    def replayed(demand: pd.Series, reorder_point: pd.Series, n_arrived: pd.Series) -> pd.DataFrame:
        columns = demand, reorder_point, n_arrived
        slices = [[c.iloc[first : first + _SLICE] for c in columns] for first in range(0, len(demand), _SLICE)]
        return pd.concat([replay(*part, safety_stock) for part in slices], ignore_index=True)

    n_dates = F.size("dates").cast("long")
    units_demanded = F.aggregate("dates.demand", F.lit(0).cast("long"), lambda total, one: total + one)
    outcome = history.select(
        *SERIES,
        n_dates.alias("n_dates"),
        units_demanded.alias("units_demanded"),
        replayed("dates.demand", "dates.reorder_point", "dates.n_arrived").alias("outcome"),
    )
    return outcome.select(
        *SERIES,
        "n_dates",
        "units_demanded",
        "outcome.units_lost",
        "outcome.stockout_dates",
        "outcome.n_orders",
        (F.col("outcome.stock_total") / F.col("n_dates")).alias("avg_stock"),
    )
