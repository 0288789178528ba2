"""Landing and normalising jobs: bronze, silver and the nightly refresh.

Layout under a warehouse folder (every data folder is written once, under a
fresh token, and becomes visible through a commit log; see
``shelfwise.sources.committed``)::

    bronze/    data, ledger and quarantine parts, one per landing run or micro-batch
    silver/    stores and products (rewritten per run; one row per pair or product),
               weather in folders per month (a run rewrites only the months its
               batches touch), inventory, sales, orders and forecasts in folders
               per month (appended per run), applied batches and quarantined records
    trusted/   one clean record per store, region, product and date, and the records
               without a complete key; each run replaces both
    reports/<name>/  one part per refresh

Each silver run reads the previous snapshot, applies the pending batches and
commits a new snapshot naming the folders it consists of.  A full reload is
the same run starting from an empty snapshot, so an incremental sequence of
runs yields the same tables as one full reload.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import month_text
from shelfwise.operators import kpi, normalize, replenishment, stock, trusted, turnover
from shelfwise.operators.ordering import dense_ids
from shelfwise.operators.readings import null_key_quarantine, usable_readings
from shelfwise.schemas import STOCK_FEED_COLUMNS, STOCK_FEED_SCHEMA
from shelfwise.sources import committed, feed_csv

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)
# Bronze records, with their place in the delivered file where they were parsed from one.
LANDED_SCHEMA = T.StructType([*STOCK_FEED_SCHEMA.fields, T.StructField("line_no", T.IntegerType(), True)])
QUARANTINE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)
APPLIED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True)])
QUARANTINE_RECORDS_SCHEMA = T.StructType(STOCK_FEED_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])

SILVER_SCHEMAS = {
    "stores": "store_id string, region string",
    "products": "product_id string, category string, price decimal(10,2), seasonality string",
    "product_origin": "product_id string, date date, category string, price decimal(10,2), seasonality string",
    "weather": "store_id string, region string, date date, condition string",
    "inventory": "inventory_id bigint, store_id string, region string, product_id string, date date, inventory_level int",
    "sales": (
        "sale_id bigint, store_id string, region string, product_id string, date date, units_sold int, "
        "discount decimal(5,2), holiday_promotion boolean, competitor_pricing decimal(10,2)"
    ),
    "orders": "order_id bigint, store_id string, region string, product_id string, date date, units_ordered int",
    "forecasts": "forecast_id bigint, store_id string, region string, product_id string, date date, demand_forecast double",
}
DIMENSIONS = ["stores", "products", "product_origin"]
EMPTY_SNAPSHOT = {"dims": None, "facts": [], "applied": [], "quarantine": [], "n_facts": 0, "weather_months": {}}
FACTS = {
    "inventory": ("inventory_id", normalize.inventory_rows),
    "sales": ("sale_id", normalize.sales_rows),
    "orders": ("order_id", normalize.order_rows),
    "forecasts": ("forecast_id", normalize.forecast_rows),
}
SILVER_TABLE_ORDER = ["stores", "products", "inventory", "sales", "orders", "weather", "forecasts"]


def _schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SILVER_SCHEMAS[name])


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the warehouse fed from ``data_dir``, inside the session's warehouse location.

    Two different source folders never share landed batches.  On a cluster the
    location must be a folder that all executors share, whatever its name;
    ``committed.commit`` notices if it isn't.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/shelfwise/{digest}"


# Bronze.


def _tokens(spark: SparkSession, root: str) -> list[str]:
    return [token for _, token, _ in committed.commit_log(spark, root)]


def read_landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every committed bronze record with its line number, which is null unless it came from a delivered file's text."""
    return committed.read_parts(spark, f"{bronze_dir}/data", _tokens(spark, bronze_dir), LANDED_SCHEMA)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every committed bronze record (17 landed columns), whether a batch run or a stream landed it."""
    return read_landed(spark, bronze_dir).select(*STOCK_FEED_COLUMNS)


def bronze_ledger(spark: SparkSession, bronze_dir: str, tokens: list[str] | None = None) -> DataFrame:
    """One row per batch ever processed: landed rows (0 when all its lines were bad) and arrival.

    ``tokens`` limits it to what some runs landed.
    """
    tokens = _tokens(spark, bronze_dir) if tokens is None else tokens
    # A stream can land a file in several micro-batches.
    parts = committed.read_parts(spark, f"{bronze_dir}/ledger", tokens, LEDGER_SCHEMA)
    return parts.groupBy("batch_id").agg(F.sum("n_rows").alias("n_rows"), F.max("received_at").alias("received_at"))


def bronze_quarantine(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return committed.read_parts(
        spark, f"{bronze_dir}/quarantine", _tokens(spark, bronze_dir), QUARANTINE_LINES_SCHEMA
    )


def land(
    spark: SparkSession, records: DataFrame, bad: DataFrame, batches: DataFrame, bronze_dir: str, detail: str
) -> None:
    """Append ``records`` to the bronze table and ``bad`` lines to its quarantine, and enter their batches in the ledger.

    All of it becomes visible at once, with the commit row that holds ``detail``.
    """
    token = committed.fresh_token()
    committed.write_part(records.select(*LANDED_SCHEMA.fieldNames()), f"{bronze_dir}/data", token)
    committed.write_part(bad, f"{bronze_dir}/quarantine", token)

    written = spark.read.parquet(f"{bronze_dir}/data/part={token}")
    rows = written.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("received_at")
    )
    bad_only = (
        spark.read.parquet(f"{bronze_dir}/quarantine/part={token}")
        .select("batch_id")
        .distinct()
        .join(batches.select("batch_id", "received_at"), "batch_id", "left")
        .select("batch_id", F.lit(0).cast("long").alias("n_rows"), "received_at")
    )
    ledger = rows.unionByName(bad_only).groupBy("batch_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.max("received_at").alias("received_at")
    )
    committed.write_part(ledger, f"{bronze_dir}/ledger", token)
    committed.commit(spark, bronze_dir, token, detail)


def bronze_load(
    spark: SparkSession, feed: DataFrame, lines: DataFrame, batches: DataFrame, bronze_dir: str
) -> DataFrame:
    """Land every batch not landed yet, exactly once; return (batch_id, n_rows, received_at).

    Typed records and the good lines parsed from delivered files are appended
    together; bad lines go to the quarantine.  Batches already in the ledger,
    which the ingest stream keeps too, are skipped, and a run only becomes visible
    when its commit row is written, so a rerun or a restart after a failure lands
    each batch once.
    """
    landed = bronze_ledger(spark, bronze_dir).select("batch_id")
    good, bad = feed_csv.csv_ingest(lines)
    incoming = feed.select(*STOCK_FEED_COLUMNS).unionByName(feed_csv.with_arrival(good, batches), allowMissingColumns=True)
    new, new_bad = (rows.join(landed, "batch_id", "left_anti") for rows in (incoming, bad))
    land(spark, new, new_bad, batches, bronze_dir, "bronze")
    return bronze_ledger(spark, bronze_dir).where(F.col("n_rows") > 0)


# Trusted records.


def publish_trusted_stock(spark: SparkSession, records: DataFrame, trusted_dir: str) -> DataFrame:
    """Write the trusted daily stock of all landed ``records`` and their quarantine; return the clean rows.

    Both become visible together once they are complete.  A rerun replaces them.
    """
    token = committed.fresh_token()
    committed.write_part(trusted.trusted_daily_stock(records), f"{trusted_dir}/daily", token)
    committed.write_part(trusted.missing_key_records(records), f"{trusted_dir}/quarantine", token)
    committed.commit(spark, trusted_dir, token, "trusted")
    return read_trusted(spark, trusted_dir)


def _latest_tokens(spark: SparkSession, root: str) -> list[str]:
    entry = committed.latest(spark, root)
    return [entry[1]] if entry else []


def read_trusted(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """The trusted daily stock as last published."""
    schema = T.StructType.fromDDL(trusted.TRUSTED_SCHEMA)
    return committed.read_parts(spark, f"{trusted_dir}/daily", _latest_tokens(spark, trusted_dir), schema)


def trusted_quarantine(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """Landed records left out of the trusted daily stock because a part of their key is missing."""
    return committed.read_parts(spark, f"{trusted_dir}/quarantine", _latest_tokens(spark, trusted_dir), STOCK_FEED_SCHEMA)


# Silver.


def _snapshot(spark: SparkSession, silver_dir: str) -> dict:
    entry = committed.latest(spark, silver_dir)
    if entry is None:
        return dict(EMPTY_SNAPSHOT)
    return {**EMPTY_SNAPSHOT, **json.loads(entry[2])}


def read_silver(spark: SparkSession, silver_dir: str, table: str, with_month: bool = False) -> DataFrame:
    """One silver table as of the latest committed snapshot.

    Fact tables are stored in folders per calendar month of their date; with
    ``with_month`` their ``month`` (``yyyy-MM``) column is kept so that
    filters on it prune whole folders.
    """
    snap = _snapshot(spark, silver_dir)
    if table in FACTS:
        schema = T.StructType(_schema(table).fields + [T.StructField("month", T.StringType(), True)])
        facts = committed.read_parts(spark, f"{silver_dir}/{table}", snap["facts"], schema)
        return facts if with_month else facts.drop("month")
    if table == "weather":
        return _read_weather_months(spark, silver_dir, snap["weather_months"])
    if table == "quarantine":
        return committed.read_parts(spark, f"{silver_dir}/quarantine", snap["quarantine"], QUARANTINE_RECORDS_SCHEMA)
    tokens = [snap["dims"]] if snap["dims"] else []
    return committed.read_parts(spark, f"{silver_dir}/{table}", tokens, _schema(table))


def _read_weather_months(spark: SparkSession, silver_dir: str, months: dict[str, str]) -> DataFrame:
    """Weather rows of the given months, each read from the run that last wrote it."""
    if not months:
        return spark.createDataFrame([], _schema("weather"))
    paths = [f"{silver_dir}/weather/part={token}/month={month}" for month, token in sorted(months.items())]
    return spark.read.schema(_schema("weather")).parquet(*paths)


def _assert_unique(df: DataFrame, key: list[str], name: str) -> None:
    incomplete = F.lit(False)
    for k in key:
        incomplete = incomplete | F.col(k).isNull()
    bad = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | incomplete)
    if bad.limit(1).count():
        raise ValueError(f"key check failed for {name}: repeated or incomplete {key}")


def _merge_dimensions(spark: SparkSession, silver_dir: str, snap: dict, usable: DataFrame) -> dict[str, DataFrame]:
    def previous(name: str) -> DataFrame:
        tokens = [snap["dims"]] if snap["dims"] else []
        return committed.read_parts(spark, f"{silver_dir}/{name}", tokens, _schema(name))

    origin_candidates = previous("product_origin").unionByName(
        usable.select("product_id", "date", "category", "price", "seasonality")
    )
    first = Window.partitionBy("product_id").orderBy(
        F.col("date").asc(),
        F.col("category").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("seasonality").asc_nulls_first(),
    )
    origin = (
        origin_candidates.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
    )
    stores = previous("stores").unionByName(normalize.dim_stores(usable)).distinct()
    return {
        "stores": stores,
        "products": origin.select("product_id", "category", "price", "seasonality"),
        "product_origin": origin,
    }


def _merge_weather(
    spark: SparkSession, silver_dir: str, snap: dict, usable: DataFrame, months: list[str]
) -> DataFrame:
    """Weather of the months touched by new readings, merged with what those months held.

    Months without new readings keep their stored rows and are not rewritten.
    """
    touched = {m: snap["weather_months"][m] for m in months if m in snap["weather_months"]}
    candidates = _read_weather_months(spark, silver_dir, touched).withColumnRenamed(
        "condition", "weather_condition"
    ).unionByName(usable.select("store_id", "region", "date", "weather_condition"))
    return normalize.dim_weather(candidates).withColumn("month", month_text("date"))


def merge_silver(
    spark: SparkSession,
    records: DataFrame,
    silver_dir: str,
    full_reload: bool = False,
    max_batches: int | None = None,
) -> DataFrame:
    """Apply pending batches of landed ``records`` to the silver tables; return (table_name, n_rows).

    Batches are applied in arrival order (received_at, then batch_id).  Rows
    with a missing key part are quarantined; dimension keys are checked before
    anything is written; dimensions are written before facts; fact ids
    continue densely from the previous snapshot.  ``full_reload`` starts from
    empty tables, replacing all seven at the commit.
    """
    snap = dict(EMPTY_SNAPSHOT)
    if not full_reload:
        snap = _snapshot(spark, silver_dir)
    applied = committed.read_parts(spark, f"{silver_dir}/applied", snap["applied"], APPLIED_SCHEMA)
    pending = records.join(applied, "batch_id", "left_anti")
    if max_batches is not None:
        first_batches = (
            pending.groupBy("batch_id")
            .agg(F.min("received_at").alias("received_at"))
            .orderBy("received_at", "batch_id")
            .limit(max_batches)
            .select("batch_id")
        )
        pending = pending.join(first_batches, "batch_id", "left_semi")

    token = committed.fresh_token()
    # Usable rows are brought together by month and numbered once; the numbering
    # stores them in the shared folder, and dimensions and facts are both read from
    # that copy.  Each month's facts then take as many files as their size needs.
    by_month = usable_readings(pending).withColumn("_month", month_text("date")).hint("rebalance", F.col("_month"))
    numbered = dense_ids(by_month.select(*STOCK_FEED_COLUMNS), "_row")
    dims = _merge_dimensions(spark, silver_dir, snap, numbered)
    # One row per calendar month of the new readings: at most the months of the date range.
    months = [r[0] for r in numbered.select(month_text("date")).distinct().collect()]
    weather = _merge_weather(spark, silver_dir, snap, numbered, months)
    for name, df, key in [
        ("stores", dims["stores"], ["store_id", "region"]),
        ("products", dims["products"], ["product_id"]),
        ("weather", weather, ["store_id", "region", "date"]),
    ]:
        _assert_unique(df, key, name)

    committed.write_part(null_key_quarantine(pending), f"{silver_dir}/quarantine", token)
    for name in DIMENSIONS:
        committed.write_part(dims[name], f"{silver_dir}/{name}", token)
    committed.write_part(weather, f"{silver_dir}/weather", token, partition_by="month")

    offset = int(snap["n_facts"])
    for name, (id_col, project) in FACTS.items():
        with_id = numbered.withColumn(id_col, F.col("_row") + F.lit(offset))
        rows = project(with_id, id_col).withColumn("month", month_text("date"))
        committed.write_part(rows, f"{silver_dir}/{name}", token, partition_by="month")
    committed.write_part(pending.select("batch_id").distinct(), f"{silver_dir}/applied", token)

    n_new = committed.read_parts(spark, f"{silver_dir}/inventory", [token], _schema("inventory")).count()
    new_snap = {
        "dims": token,
        # A run without new rows wrote no month folders; it is left out of the fact list.
        "facts": snap["facts"] + ([token] if n_new else []),
        "applied": snap["applied"] + [token],
        "quarantine": snap["quarantine"] + [token],
        "n_facts": offset + n_new,
        "weather_months": {**snap["weather_months"], **{m: token for m in months}},
    }
    committed.commit(spark, silver_dir, token, json.dumps(new_snap))
    return silver_counts(spark, silver_dir)


def silver_counts(spark: SparkSession, silver_dir: str) -> DataFrame:
    """(table_name, n_rows) of the seven silver tables in the latest snapshot."""
    snap = _snapshot(spark, silver_dir)
    counts = []
    for name in SILVER_TABLE_ORDER:
        n = snap["n_facts"] if name in FACTS else read_silver(spark, silver_dir, name).count()
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def silver_reset(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Replace all seven silver tables with empty ones; return (table_name, n_rows)."""
    empty = spark.createDataFrame([], STOCK_FEED_SCHEMA)
    return merge_silver(spark, empty, silver_dir, full_reload=True)


def silver_load(spark: SparkSession, records: DataFrame, silver_dir: str) -> DataFrame:
    """Rebuild all seven silver tables from ``records``; safe to rerun."""
    return merge_silver(spark, records, silver_dir, full_reload=True)


def incremental_silver_merge(
    spark: SparkSession, records: DataFrame, silver_dir: str, max_batches: int | None = None
) -> DataFrame:
    """Apply the batches of ``records`` not applied yet (at most ``max_batches``, oldest first)."""
    return merge_silver(spark, records, silver_dir, full_reload=False, max_batches=max_batches)


# Reports over silver.

REPORTS = [
    "stock_by_product",
    "stock_by_region",
    "stock_by_store",
    "reorder_points",
    "low_inventory",
    "turnover_report",
    "kpi_summary",
]


def silver_reports(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """The seven inventory reports computed from the silver tables."""
    inventory = read_silver(spark, silver_dir, "inventory", with_month=True)
    sales = read_silver(spark, silver_dir, "sales", with_month=True)
    products = read_silver(spark, silver_dir, "products")
    return {
        "stock_by_product": stock.stock_by_product(inventory, products),
        "stock_by_region": stock.stock_by_region(inventory, products),
        "stock_by_store": stock.stock_by_store(inventory, products),
        "reorder_points": replenishment.reorder_points(sales, products),
        "low_inventory": replenishment.low_inventory(inventory, products, sales=sales),
        "turnover_report": turnover.turnover_report(inventory, products, sales=sales),
        "kpi_summary": kpi.kpi_summary(inventory, products),
    }


def nightly_inventory_refresh(
    spark: SparkSession, feed: DataFrame, lines: DataFrame, batches: DataFrame, root: str
) -> DataFrame:
    """Land new files, rebuild silver from all of bronze and publish the seven reports.

    Returns (report_name, n_rows).  Each step commits only when complete, so
    rerunning after a failure resumes from the last committed step's output.
    """
    bronze_dir, silver_dir = f"{root}/bronze", f"{root}/silver"
    bronze_load(spark, feed, lines, batches, bronze_dir)
    silver_load(spark, read_bronze(spark, bronze_dir), silver_dir)
    counts = []
    for name, report in silver_reports(spark, silver_dir).items():
        token = committed.fresh_token()
        folder = f"{root}/reports/{name}"
        committed.write_part(report, folder, token)
        committed.commit(spark, folder, token, name)
        counts.append((name, spark.read.parquet(f"{folder}/part={token}").count()))
    return spark.createDataFrame(counts, "report_name string, n_rows bigint")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    entry = committed.latest(spark, f"{root}/reports/{name}")
    if entry is None:
        raise ValueError(f"report {name} has not been published under {root}")
    return spark.read.parquet(f"{root}/reports/{name}/part={entry[1]}")
