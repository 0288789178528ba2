"""Dates on which a series' demand moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.demand import daily_units
from shelfwise.schemas import SERIES

_TIE = 1e-9


def level_shifts(units: np.ndarray, min_dates: int, penalty: float) -> list[int]:
    """Positions at which the cheapest split of ``units`` begins a new run.

    A split costs the squared distances of ln(1 + units) from the mean of their run, and
    for each cut ``penalty`` times the noise between neighbouring days times ln(n).
    The cheapest split of every remainder is found from the end backwards, so equally
    cheap splits can be told apart by their number of cuts, then by their earliest cut.
    """
    n = len(units)
    y = np.log1p(units)
    steps = np.diff(y)
    if n < 2 * min_dates or not steps.any():
        return []
    per_cut = penalty * (steps @ steps) / (2 * (n - 1)) * np.log(n)
    y = y - y.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y * y))
    # For the remainder from each date on: its least cost, cuts, and first cut.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.full(n + 1, n)
    cost[n], cuts[n] = -per_cut, -1
    lengths = np.arange(min_dates, n + 1, dtype=float)
    for start in [*range(n - min_dates, min_dates - 1, -1), 0]:
        first = start + min_dates
        sums = total[first:] - total[start]
        sums *= sums
        sums /= lengths[: n + 1 - first]
        whole = squares[first:] - squares[start]
        whole -= sums
        np.maximum(whole, 0, out=whole)
        whole += per_cut
        whole += cost[first:]
        end = first + int(whole.argmin())
        tied = np.flatnonzero(whole <= whole[end - first] * (1 + _TIE) + 1e-12 * per_cut)
        if len(tied) > 1:
            end = first + int(tied[np.argmin(cuts[first + tied])])
        cost[start], cuts[start], following[start] = whole[end - first], cuts[end] + 1, end
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def demand_level_shifts(readings: DataFrame, min_dates: int = 14, penalty: float = 3.0) -> DataFrame:
    """One row per lasting change of a series' daily sales: its date and the mean sales of the runs around it.

    Days without known sales are skipped, and negative sums count as 0.  A run has at
    least ``min_dates`` dates.  Each series is one row with an array of its dates, which
    the calendar bounds, so no product is too common for a task.
    """

    @F.pandas_udf("array<struct<at int, before double, after double>>")
    def find(series: pd.Series) -> pd.Series:
        def shifts(units: np.ndarray) -> list[dict]:
            units = np.asarray(units, dtype=float)
            cuts = level_shifts(units, min_dates, penalty)
            means = [run.mean() for run in np.split(units, cuts)]
            return [{"at": at, "before": a, "after": b} for at, a, b in zip(cuts, means, means[1:])]

        return series.map(shifts)

    day = F.struct("date", F.greatest("units", F.lit(0)).cast("double").alias("units"))
    lines = daily_units(readings).groupBy(*SERIES).agg(F.sort_array(F.collect_list(day)).alias("days"))
    long_enough = lines.where(F.size("days") >= 2 * min_dates)
    found = long_enough.select(*SERIES, "days.date", F.explode(find("days.units")).alias("shift"))
    return found.select(
        *SERIES,
        F.get("date", F.col("shift.at")).alias("shift_date"),
        F.col("shift.before").alias("level_before"),
        F.col("shift.after").alias("level_after"),
    )
