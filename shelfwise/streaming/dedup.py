"""Streaming removal of repeated stock records, keeping each record's first arrival.

Two records are copies when their 15 delivered fields are equal (NULL equal
to NULL).  Every micro-batch stores its distinct records, each with its earliest
(received_at, batch_id); reading the table keeps the earliest of all micro-batches.
These stored records are all the memory the stream needs, and they are never
expired, because a copy may arrive arbitrarily late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.schemas import FEED_COLUMNS, FEED_FIELDS, STOCK_FEED_SCHEMA
from shelfwise.sources import committed
from shelfwise.streaming.epochs import commit_epoch, epoch_entries

FIRSTS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS]
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)


def first_arrivals(records: DataFrame) -> DataFrame:
    """One row per distinct record with the batch and time of its earliest arrival."""
    return (
        records.groupBy(*FEED_COLUMNS)
        .agg(F.min(F.struct("received_at", "batch_id")).alias("_first"))
        .select(*FEED_COLUMNS, "_first.batch_id", "_first.received_at")
    )


def start(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    records = spark.readStream.schema(STOCK_FEED_SCHEMA).parquet(landing_dir)

    def store(micro: DataFrame, epoch: int) -> None:
        token = committed.fresh_token()
        committed.write_part(first_arrivals(micro), f"{out_dir}/firsts", token)
        commit_epoch(micro.sparkSession, out_dir, token, epoch)

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def distinct_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every distinct record received so far, as it first arrived."""
    tokens = [token for token, _ in epoch_entries(spark, out_dir).values()]
    return first_arrivals(committed.read_parts(spark, f"{out_dir}/firsts", tokens, FIRSTS_SCHEMA))
