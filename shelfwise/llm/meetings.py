"""Comparing the rows of a group with each other in tasks of bounded size.

A group of any size is cut into blocks.  Each pair of blocks is a *meeting*, which
one call compares in memory; rows travel to as many meetings as their group has
blocks.  Many small meetings share a call.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored

BLOCK_ROWS = 1024
_CALL_ROWS = 8192
# What the details of a row may weigh on average, if rows have a weight; heavier ones take smaller blocks.
_ROW_WEIGHT = 512


def arrange_meetings(rows: DataFrame, group: str, node: str, weight: str | None = None) -> DataFrame:
    """Deal out ``rows`` to the meetings of their groups; groups of one row are dropped.

    ``group``, ``node`` and ``weight`` name long columns.  Adds meeting, block and across
    (whether the meeting compares two different blocks).  A row with a weight above
    ``_ROW_WEIGHT`` counts as several rows.
    """
    counted = F.greatest(F.lit(1.0), F.col(weight) / _ROW_WEIGHT) if weight else F.lit(1.0)
    sizes = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(counted).alias("size")).where("n > 1")
    blocks = F.least(F.ceil(F.col("size") / BLOCK_ROWS), "n").cast("int")
    blocked = rows.join(sizes, group).select(
        *rows.columns,
        F.pmod(F.xxhash64(node), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    return stored(
        blocked.select(
            *rows.columns,
            "block",
            (F.col("block") != F.col("other")).alias("across"),
            F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        ),
        "meetings",
    )


def hold_meetings(meetings: DataFrame, details: DataFrame, node: str, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str, weight: str | None = None) -> DataFrame:
    """Join ``details`` to the dealt rows and call ``compare`` with the rows of each meeting."""
    counted = F.greatest(F.lit(1.0), F.col(weight) / _ROW_WEIGHT) if weight else F.lit(1.0)
    calls = max(1, int((meetings.agg(F.sum(counted)).first()[0] or 0) // _CALL_ROWS))

    def compare_each(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(meeting) for _, meeting in rows.groupby("meeting", sort=False)])

    return (
        meetings.join(details, node).groupBy(F.pmod("meeting", F.lit(calls))).applyInPandas(compare_each, schema)
    )


def keep_met(linked: np.ndarray, meeting: pd.DataFrame) -> np.ndarray:
    """Clear the pairs that this meeting doesn't decide: a row with itself, and rows of one block if two meet."""
    np.fill_diagonal(linked, False)
    if meeting["across"].iloc[0]:
        block = meeting["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    return linked


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the symmetric matrix ``linked``."""
    found = ids
    while True:
        lower = np.minimum(found, np.where(linked, found, np.iinfo(np.int64).max).min(axis=1))
        if (lower == found).all():
            return found
        found = lower
