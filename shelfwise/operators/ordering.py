"""Dense numbering and running totals over a total order, without a global window.

A window without PARTITION BY runs in a single task.  These helpers instead
range-partition the data, write it once as Parquet to the shared checkpoint
folder with the place of every row, so that the order is fixed even if
executors are lost and later steps read only their columns, count each
partition, and add the counts of all earlier partitions.  Only the per-
partition totals (one row per partition, bounded by the partition count) are
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _placed(df: DataFrame) -> DataFrame:
    """Store ``df`` with the partition (_pid) and position (_pos) that each row was written from."""
    rows = stored(df.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    return rows.withColumns(
        {"_pid": F.shiftright("_place", _ROW_BITS), "_pos": F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)}
    ).drop("_place")


def _partition_offsets(tagged: DataFrame, value: str | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_v"))
    totals = tagged.groupBy("_pid").agg(*aggs)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    out = totals.withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if value is not None:
        out = out.withColumn("_v_before", F.sum("_v").over(before))
    return out.drop("_n", "_v")


def dense_ids(df: DataFrame, id_col: str, order: Sequence[str | Column] | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N with no gaps.

    Without ``order`` the numbering follows the stored layout.  With ``order``
    row i gets the i-th position in that order; rows equal in every ordering
    column are interchangeable.  The data is range partitioned on the order
    plus a per-row tie-break, so even a large group of identical rows spreads
    over many partitions.
    """
    if order:
        order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
        spread = df.withColumn("_tie", F.monotonically_increasing_id())
        df = spread.repartitionByRange(*order_cols, F.col("_tie")).sortWithinPartitions(
            *order_cols, F.col("_tie")
        ).drop("_tie")
    tagged = _placed(df)
    offsets = _partition_offsets(tagged, None)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (F.col("_n_before") + F.col("_pos") + 1).cast("long")
    )
    return numbered.select(id_col, *df.columns)


def running_total(df: DataFrame, order: Sequence[Column], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (break ties explicitly).  Within a range
    partition the running sum is a windowed sum; the totals of earlier
    partitions are added from a per-partition table.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = _placed(ranged)
    offsets = _partition_offsets(tagged, value)
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.sum(value).over(within))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.coalesce(F.col("_v_before"), F.lit(0)) + F.col("_local"))
        .select(*df.columns, out_col)
    )
