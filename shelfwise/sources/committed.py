"""Folders of Parquet data that become visible only once committed.

A job writes each attempt's output under a fresh folder named by a token and
then appends one row naming that token to a small commit log.  Readers only
read committed folders, so an attempt that dies half-way leaves nothing
visible, and nothing is ever deleted or overwritten in place: a rerun simply
writes and commits a new token.  The commit log holds one row per run, so
it stays small however much data the folders hold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import new_token

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("token", T.StringType(), False),
        T.StructField("detail", T.StringType(), True),
    ]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def fresh_token() -> str:
    """Folder name part of one attempt; always starts with a letter so it stays text."""
    return "c" + new_token()


def commit_log(spark: SparkSession, root: str) -> list[tuple[int, str, str | None]]:
    """Committed (seq, token, detail) rows of ``root`` in commit order (one per run)."""
    log = _read_or_none(spark, f"{root}/_commits", LOG_SCHEMA)
    if log is None:
        return []
    return [(r.seq, r.token, r.detail) for r in log.orderBy("seq").collect()]


def latest(spark: SparkSession, root: str) -> tuple[int, str, str | None] | None:
    """The last committed row of ``root``; one row reaches the driver, however many runs there were."""
    log = _read_or_none(spark, f"{root}/_commits", LOG_SCHEMA)
    row = None if log is None else log.agg(F.max(F.struct("seq", "token", "detail")).alias("last")).first()["last"]
    return None if row is None else (row["seq"], row["token"], row["detail"])


def commit(spark: SparkSession, root: str, token: str, detail: str | None = None) -> int:
    """Append the commit row of ``token``; its data must already be written.

    An executor writes the row and the log is listed here, so a row that can't be found
    again shows that they don't share the folder.
    """
    last = latest(spark, root)
    seq = last[0] + 1 if last else 1
    row = spark.createDataFrame([(seq, token, detail)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    log = _read_or_none(spark, f"{root}/_commits", LOG_SCHEMA)
    if log is None or log.where(F.col("token") == token).isEmpty():
        raise RuntimeError(f"{root} must be in a folder shared by all executors")
    return seq


def read_parts(
    spark: SparkSession, folder: str, tokens: list[str], schema: T.StructType
) -> DataFrame:
    """Union of the committed parts ``folder/part=<token>``; empty with ``schema`` when none."""
    if not tokens:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/part={t}" for t in tokens]
    # The folder is the base path, so ``part`` (and any folders per value
    # below it) are read as columns; only the declared ones are kept.
    parts = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    return parts.select(*schema.fieldNames())


def write_part(df: DataFrame, folder: str, token: str, partition_by: str | None = None) -> None:
    """Write one uncommitted part; the folder is new, so nothing existing is replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{folder}/part={token}")
