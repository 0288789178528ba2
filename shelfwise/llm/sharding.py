"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a row's hash.  A bucket over the
byte limit is split on one more bit; buckets that fit stay whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored

HASH_BITS = 62
_SPARE_BITS = 4


def _prefix(depth: int) -> Column:
    """The leading ``depth`` bits of the column ``key``."""
    return F.shiftright("key", HASH_BITS - depth)


def _row_key() -> Column:
    """Half of the bits come from the row's content, half from its number, so that exact copies can be parted."""
    half = HASH_BITS // 2
    mask = F.lit((1 << half) - 1).cast("long")
    content = F.xxhash64("doc_id", "text").bitwiseAND(mask)
    number = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(mask)
    return F.shiftleft(content, half).bitwiseOR(number)


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Give every row of ``documents`` (doc_id, text) a shard of at most ``max_bytes`` of UTF-8 text.

    Returns doc_id, n_bytes, shard (the bucket's hash bits as a string of 0 and
    1; empty if one bucket holds all) and depth (their number).  A text over the
    limit gets a shard of its own.  A null text has 0 bytes; repeated rows are
    counted and placed one by one, and may go to different shards; an empty table
    gives no rows.

    Sizes are summed per hash cell, a few cells per expected shard, and the cells'
    sums are rolled up to every shorter prefix.  A cell belongs to the shortest
    prefix that fits.  Cells that are still too large are split on further bits in
    another pass over their rows alone.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), _row_key().alias("key"))
    rows = stored(sized, "shard-rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    done, depth, bits = [], 0, min(HASH_BITS, max(1, math.ceil(math.log2(total / max_bytes + 1))) + _SPARE_BITS)
    while True:
        deeper = min(HASH_BITS, depth + bits)
        cells = rows.groupBy(_prefix(deeper).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deeper)))).withColumn(
            "prefix", F.expr(f"shiftright(cell, {deeper} - depth)")
        )
        fitting = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n"))
        if deeper < HASH_BITS:
            fitting = fitting.where((F.col("n_bytes") <= max_bytes) | (F.col("n") == 1))
        directory = stored(
            levels.select("cell", "depth", "prefix")
            .join(fitting.select("depth", "prefix"), ["depth", "prefix"])
            .groupBy("cell")
            .agg(F.min(F.struct("depth", "prefix")).alias("bucket")),
            "shard-directory",
        )
        placed = rows.withColumn("cell", _prefix(deeper)).join(directory, "cell", "left")
        done.append(placed.where(F.col("bucket").isNotNull()))
        rest = placed.where(F.col("bucket").isNull()).select("doc_id", "n_bytes", "key")
        if cells.join(directory, "cell", "left_anti").isEmpty():
            break
        rows, depth, bits = stored(rest, "shard-rows"), deeper, 2 * _SPARE_BITS
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    bits_text = F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), F.lit("0"))
    return out.select(
        "doc_id",
        "n_bytes",
        F.when(F.col("bucket.depth") == 0, "").otherwise(bits_text).alias("shard"),
        F.col("bucket.depth").alias("depth"),
    )
