"""Exactly-once output of micro-batches written with ``foreachBatch``.

Spark replays a micro-batch after a restart if its end was not recorded in
the checkpoint.  Each micro-batch therefore writes its output under a fresh
token and then commits ``(epoch, token)``; readers take, for every epoch,
only its last committed token.  A replayed epoch commits again and replaces
its earlier output instead of adding to it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.sources import committed


def commit_epoch(spark: SparkSession, root: str, token: str, epoch: int, **detail) -> None:
    committed.commit(spark, root, token, json.dumps({"epoch": int(epoch), **detail}))


def epoch_entries(spark: SparkSession, root: str) -> dict[int, tuple[str, dict]]:
    """Last committed (token, detail) of every epoch."""
    out: dict[int, tuple[str, dict]] = {}
    for _, token, detail in committed.commit_log(spark, root):
        info = json.loads(detail)
        out[info["epoch"]] = (token, info)
    return out


def state_before(spark: SparkSession, root: str, epoch: int) -> tuple[str, dict] | None:
    """Output of the latest epoch before ``epoch`` (the state a replayed epoch starts from)."""
    earlier = {e: v for e, v in epoch_entries(spark, root).items() if e < epoch}
    return earlier[max(earlier)] if earlier else None


def read_epochs(spark: SparkSession, root: str, folder: str, schema: T.StructType) -> DataFrame:
    """Union of every epoch's committed part of ``root/folder``."""
    tokens = [token for token, _ in epoch_entries(spark, root).values()]
    return committed.read_parts(spark, f"{root}/{folder}", tokens, schema)
