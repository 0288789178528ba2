"""Session settings and shared-folder helpers.

Jobs that cut lineage or publish tables need a folder every executor can
reach.  The cluster names one in ``spark.checkpoint.dir``; it is read from the
session and only set here when the session runs in local mode without one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; AQE re-plans joins and
# coalesces partitions at runtime and splits skewed join partitions, and the
# RocksDB state store keeps large streaming state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfwise", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without one
    gets a fresh private folder; on a cluster a missing setting is an error,
    because a machine-local folder would be invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoint-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_token() -> str:
    """A unique name for one job attempt's output folder."""
    return uuid.uuid4().hex


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and later steps read only the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{new_token()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
