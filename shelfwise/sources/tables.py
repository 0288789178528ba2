"""Readers of the landed Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The readers
declare nothing beyond the path: Parquet carries its own schema, and Catalyst
prunes columns and pushes filters into the scan for every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed stock records: 15 delivered fields plus batch_id and received_at."""
    return read_table(spark, data_dir, "stock_feed")


def feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file."""
    return read_table(spark, data_dir, "feed_batches")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text of the newest files, one row per physical line."""
    return read_table(spark, data_dir, "feed_lines")


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order placed with a supplier."""
    return read_table(spark, data_dir, "purchase_orders")


def goods_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery against an order; rows can repeat."""
    return read_table(spark, data_dir, "goods_receipts")
