"""Continuous ingestion of delivered CSV files into bronze.

Delivered files land as Parquet rows of ``(batch_id, line_no, line)``.  The
stream reads them with a declared schema, parses each micro-batch exactly
as the batch CSV ingest does, attaches the file's arrival time and appends
good records and quarantined lines once per micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans import warehouse
from shelfwise.schemas import FEED_FIELDS, FEED_LINES_SCHEMA
from shelfwise.sources import committed, feed_csv

BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS]
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)


def start(
    spark: SparkSession,
    landing_dir: str,
    read_batches: Callable[[], DataFrame],
    bronze_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream into the bronze table in ``bronze_dir``.

    ``read_batches`` reads the table with one row per delivered file, which gives
    arrival times.  It is called for every micro-batch, so files registered while
    the stream runs are found.  Lines of a file that is not registered yet fail
    their micro-batch, which the restarted stream repeats; no line is lost.
    """
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def land(micro: DataFrame, epoch: int) -> None:
        session, name = micro.sparkSession, json.dumps({"stream": checkpoint_dir})[:-1]
        detail = f"{name}, \"epoch\": {epoch}}}"
        log = committed.commit_log(session, bronze_dir)
        if any(done == detail for _, _, done in log):
            return
        arrivals = read_batches().select("batch_id", "received_at")
        unknown = micro.select("batch_id").dropna().distinct().join(arrivals, "batch_id", "left_anti").limit(5).collect()
        if unknown:
            raise LookupError(f"files not registered yet: {[row['batch_id'] for row in unknown]}")
        others = [token for _, token, done in log if not done.startswith(name)]
        landed = warehouse.bronze_ledger(session, bronze_dir, others).select("batch_id")
        good, bad = feed_csv.csv_ingest(micro.join(landed, "batch_id", "left_anti"))
        warehouse.land(session, feed_csv.with_arrival(good, arrivals), bad, arrivals, bronze_dir, detail)

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every bronze record parsed from a delivered line, with its batch's arrival time."""
    parsed = warehouse.read_landed(spark, bronze_dir).where(F.col("line_no").isNotNull())
    return parsed.select(*BRONZE_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Lines that didn't parse, with the reason."""
    return warehouse.bronze_quarantine(spark, bronze_dir)


__all__ = ["start", "bronze_rows", "quarantined_lines"]
