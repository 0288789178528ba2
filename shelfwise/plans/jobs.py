"""Report and audit jobs over a folder of landed tables.

Every job takes a session and the folder holding ``stock_feed``,
``feed_batches`` and ``feed_lines`` and returns a DataFrame.  Reports are lazy; jobs
that publish a table write it first.  Reports read the usable readings of ``stock_feed`` and take
product attributes from the product dimension derived from the same
readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    backtest,
    demand,
    forecasting,
    kpi,
    level_shifts,
    normalize,
    quality,
    replenishment,
    segmentation,
    stock,
    substitution,
    suppliers,
    transfers,
    turnover,
)
from shelfwise.operators.readings import null_key_quarantine as _null_key_quarantine
from shelfwise.operators.readings import usable_readings
from shelfwise.plans import publishing, warehouse
from shelfwise.sources import committed, feed_csv, tables


# Last training day and first held-out day of the demand model.
DEMAND_TRAIN_UNTIL = dt.date(2024, 10, 31)
DEMAND_HELD_OUT_FROM = dt.date(2024, 11, 1)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a complete key, with trimmed store and product codes."""
    return usable_readings(tables.stock_feed(spark, data_dir))


def _with_products(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    r = readings(spark, data_dir)
    return r, normalize.dim_products(r)


def _write_quarantine(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> None:
    folder = f"{warehouse.warehouse_root(spark, data_dir)}/{name}"
    token = committed.fresh_token()
    committed.write_part(rows, folder, token)
    committed.commit(spark, folder, token, name)


# Silver dimensions and facts.


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product, with the attributes of its earliest reading."""
    return normalize.dim_products(readings(spark, data_dir))


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (store_id, region) pairs; one store may appear in several regions."""
    return normalize.dim_stores(readings(spark, data_dir))


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One condition per store, region and date: the smallest, NULL before every value."""
    return normalize.dim_weather(readings(spark, data_dir))


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory facts: one stock reading per usable record, with dense ids 1..N."""
    return normalize.fact_inventory(readings(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts: units sold, discount, two-valued promotion flag and competitor price per usable record, with dense ids."""
    return normalize.fact_sales(readings(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts: units ordered per usable record, with dense ids."""
    return normalize.fact_orders(readings(spark, data_dir))


def fact_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast facts: the supplied demand forecast per usable record, copied unchanged, with dense ids."""
    return normalize.fact_forecasts(readings(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory readings numbered 1..N by date, store, region, product and level."""
    return normalize.surrogate_keys(readings(spark, data_dir))


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with a missing key part, unchanged, plus the failing check; also written to a quarantine."""
    bad = _null_key_quarantine(tables.stock_feed(spark, data_dir))
    _write_quarantine(spark, data_dir, "null_key_quarantine", bad)
    return bad


# Stock reports.


def stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every historical reading per product (not stock on hand), largest first."""
    return stock.stock_by_product(*_with_products(spark, data_dir))


def stock_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every historical reading per region and product."""
    return stock.stock_by_region(*_with_products(spark, data_dir))


def stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its product's category, by store and product, newest first."""
    return stock.stock_by_store(*_with_products(spark, data_dir))


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent reading of every series; same-day ties go to the lowest level, NULL last."""
    return stock.latest_inventory(readings(spark, data_dir))


def daily_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, region and date: products counted, rows, sums of sales, orders and stock, stockouts."""
    return stock.daily_store_totals(readings(spark, data_dir))


def category_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock, sales and stockout totals by region and category with all subtotals."""
    return stock.category_region_rollup(*_with_products(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, dates present, missing dates and extra same-day readings per series."""
    return stock.series_coverage(readings(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive recorded dates at zero stock, per series."""
    return stock.stockout_episodes(readings(spark, data_dir))


def stock_asof_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every series at each month end, from its latest reading on or before that day."""
    return stock.stock_asof_month_end(readings(spark, data_dir))


def store_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions each store reported under, with first and last dates and whether it is current."""
    return stock.store_region_history(readings(spark, data_dir))


# Replenishment.


def sales_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``start_date`` and ``end_date`` of the recent-sales window (NULL when empty)."""
    return replenishment.sales_window(readings(spark, data_dir))


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales readings inside the global recent-sales window, repeats kept."""
    return replenishment.recent_sales(readings(spark, data_dir))


def avg_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean units sold per series over the rows present in the window."""
    return replenishment.avg_daily_sales(readings(spark, data_dir))


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest level and reorder point (``round(rate * lead time)``) of series with recent sales."""
    return replenishment.inventory_position(readings(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder point with and without a flat safety stock, from the unrounded rate."""
    return replenishment.reorder_points(*_with_products(spark, data_dir))


def low_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose latest level is strictly below the reorder point; no safety stock."""
    return replenishment.low_inventory(*_with_products(spark, data_dir))


def order_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order quantity lifting each understocked series to its reorder point with safety stock."""
    return replenishment.order_recommendations(*_with_products(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days the latest stock lasts at the recent average daily sales."""
    return replenishment.days_of_cover(*_with_products(spark, data_dir))


def overstock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series holding stock that recent sales would take more than ``max_cover_days`` to clear."""
    return replenishment.overstock_alert(*_with_products(spark, data_dir))


def safety_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical safety stock and reorder point from the spread of recent daily sales."""
    return replenishment.safety_stock_levels(readings(spark, data_dir))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between stores of a region, so that spare stock covers shortages before anything is ordered."""
    return transfers.stock_transfer_plan(readings(spark, data_dir))


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost sales, stockouts, orders and mean stock per series, had the reorder rule been followed."""
    return backtest.reorder_policy_backtest(readings(spark, data_dir))


def replenishment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transfers that cover shortages and, within a budget, orders for the rest; return the orders."""
    root = warehouse.warehouse_root(spark, data_dir)
    return publishing.replenishment_run(spark, readings(spark, data_dir), f"{root}/replenishment")


# Suppliers.


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time-in-full rate, fill rate and lead time of every supplier."""
    return suppliers.supplier_performance(tables.purchase_orders(spark, data_dir), tables.goods_receipts(spark, data_dir))


def stock_age_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries that the stock on hand comes from, newest first, and their age at the count."""
    return suppliers.stock_age_by_delivery(
        readings(spark, data_dir), tables.purchase_orders(spark, data_dir), tables.goods_receipts(spark, data_dir)
    )


def late_delivery_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders whose store ran out of the product while it waited, with the dates out of stock."""
    return suppliers.late_delivery_stockouts(
        readings(spark, data_dir), tables.purchase_orders(spark, data_dir), tables.goods_receipts(spark, data_dir)
    )


# Turnover.


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per series and calendar month (NULL when every value is NULL)."""
    return turnover.monthly_sales(readings(spark, data_dir))


def monthly_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean stock per series and calendar month."""
    return turnover.monthly_inventory(readings(spark, data_dir))


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units sold over monthly mean stock, rounded to 2 places."""
    return turnover.monthly_turnover(*_with_products(spark, data_dir))


def turnover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly turnover rated High, Moderate, Low or N/A from the rounded ratio."""
    return turnover.turnover_report(*_with_products(spark, data_dir))


def turnover_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change of each series' turnover ratio; a gap month gives NULL."""
    return turnover.turnover_trend(readings(spark, data_dir))


def monthly_sales_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sales with late records posted to a month still open, so closed months never change."""
    root = warehouse.warehouse_root(spark, data_dir)
    return publishing.publish_sales_close(spark, tables.stock_feed(spark, data_dir), f"{root}/sales_close")


def tied_up_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money held in stock at each month's end per region and category, and the part in slow-moving goods."""
    return turnover.tied_up_capital(*_with_products(spark, data_dir))


# KPIs.


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and readings at exactly zero per series; rows are counted, not dates."""
    return kpi.stockout_days(readings(spark, data_dir))


def avg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean stock per series over its whole history."""
    return kpi.avg_inventory(readings(spark, data_dir))


def inventory_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first to last reading, and the mean stock repeated as the so-called age."""
    return kpi.inventory_age(readings(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout rate, mean stock and days tracked per series, highest stockout rate first."""
    return kpi.kpi_summary(*_with_products(spark, data_dir))


def restated_kpis_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose KPIs changed once records that arrived after ``cutoff`` are included."""
    return kpi.restated_kpis_after_late_rows(readings(spark, data_dir))


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lost to stockouts per series and month: forecast above sales on zero-stock readings."""
    return kpi.lost_sales_estimate(readings(spark, data_dir))


# Data quality.


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes on several landed records, with the number of attribute variants."""
    return quality.duplicate_products(tables.stock_feed(spark, data_dir))


def store_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store codes recorded under more than one region (a warning; such stores are legal)."""
    return quality.store_region_conflicts(tables.stock_feed(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the product and weather keys that repeat or are incomplete before deduplication."""
    return quality.primary_key_violations(tables.stock_feed(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store codes of landed records that match no store delivering files."""
    return quality.foreign_key_orphans(tables.stock_feed(spark, data_dir), tables.feed_batches(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose 15 fields occur on several rows, with copies and distinct files."""
    return quality.duplicate_records(tables.stock_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived more than ``max_delay_days`` after their business date."""
    return quality.late_arrivals(tables.stock_feed(spark, data_dir))


def resent_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once (same name and store), with first and last arrival."""
    return quality.resent_batch_detection(tables.feed_batches(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose declared row count is missing or differs from the data rows received."""
    return quality.batch_reconciliation(
        tables.feed_batches(spark, data_dir), tables.stock_feed(spark, data_dir), tables.feed_lines(spark, data_dir)
    )


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input column, values that exceed the declared width or do not parse as the declared type."""
    return quality.type_violations(tables.stock_feed(spark, data_dir), tables.feed_lines(spark, data_dir))


def text_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and labels that differ only in case, edge spaces or Unicode composition."""
    return quality.text_variant_audit(tables.stock_feed(spark, data_dir))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative or implausible stock counts and sales spikes, one row per reading and reason."""
    return quality.reading_anomalies(readings(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing shelf price per product: one row per run of dates at one daily price."""
    return quality.product_price_history(readings(spark, data_dir))


# Demand analytics.


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied forecast against units sold per series and month: MAE, bias and WAPE."""
    return demand.forecast_accuracy(readings(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units sold on promotion days against regular days, per region and category."""
    return demand.promotion_uplift(*_with_products(spark, data_dir))


def weather_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units sold per category and weather, relative to the category's overall mean."""
    return demand.weather_sales_effect(*_with_products(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units sold per category and month of year, relative to the category's overall mean."""
    return demand.seasonal_index(*_with_products(spark, data_dir))


def discount_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units sold at each discount depth, per category."""
    return demand.discount_sales_profile(*_with_products(spark, data_dir))


def price_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gap between each product's mean shelf price and mean competitor price."""
    return demand.price_competitiveness(readings(spark, data_dir))


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed A, B or C by their cumulative share of total sales revenue."""
    return demand.abc_classification(*_with_products(spark, data_dir))


def demand_variability_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """X, Y or Z class of each series by the coefficient of variation of its daily sales."""
    return demand.demand_variability_xyz(readings(spark, data_dir))


def rolling_sales_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and readings per series over the ``days`` calendar days ending on each recorded date."""
    return demand.rolling_sales_7d(readings(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` best-selling products of each region (NULL sales count as 0)."""
    return demand.top_products_by_region(*_with_products(spark, data_dir))


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecast per series by simple exponential smoothing of its daily sales."""
    return demand.exponential_smoothing_forecast(readings(spark, data_dir))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a series' daily sales moved to a lasting new level, with the levels around them."""
    return level_shifts.demand_level_shifts(readings(spark, data_dir))


def stockout_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of a category that sell more while another is out of stock, against stores that still have it."""
    return substitution.stockout_substitution(*_with_products(spark, data_dir))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct (store, product) series per region and month (HyperLogLog++)."""
    return demand.approx_distinct_series(readings(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units sold per category."""
    return demand.approx_sales_quantiles(*_with_products(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least ``min_share`` of all readings, with their reading counts."""
    return demand.approx_heavy_products(readings(spark, data_dir))


# Delivered CSV files.


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good typed records parsed from the delivered lines; bad lines are written to a quarantine."""
    good, bad = feed_csv.csv_ingest(tables.feed_lines(spark, data_dir))
    _write_quarantine(spark, data_dir, "csv_quarantine", bad)
    return good


# Landing and normalising.  Outputs go to the warehouse folder of ``data_dir``
# inside the session's warehouse location; see ``shelfwise.plans.warehouse``.


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every not-yet-landed batch of the feed once; (batch_id, n_rows, received_at)."""
    root = warehouse.warehouse_root(spark, data_dir)
    return warehouse.bronze_load(
        spark,
        tables.stock_feed(spark, data_dir),
        tables.feed_lines(spark, data_dir),
        tables.feed_batches(spark, data_dir),
        f"{root}/bronze",
    )


def trusted_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land what is new, then publish one clean record per store, region, product and date from all of bronze."""
    bronze_load(spark, data_dir)
    root = warehouse.warehouse_root(spark, data_dir)
    return warehouse.publish_trusted_stock(spark, warehouse.read_bronze(spark, f"{root}/bronze"), f"{root}/trusted")


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven silver tables from all landed records; (table_name, n_rows)."""
    root = warehouse.warehouse_root(spark, data_dir)
    return warehouse.silver_load(spark, tables.stock_feed(spark, data_dir), f"{root}/silver_full")


def incremental_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed batches not applied yet to the incrementally kept silver tables."""
    root = warehouse.warehouse_root(spark, data_dir)
    return warehouse.incremental_silver_merge(spark, tables.stock_feed(spark, data_dir), f"{root}/silver_incremental")


def nightly_inventory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new files, rebuild silver and publish the seven reports; (report_name, n_rows)."""
    root = warehouse.warehouse_root(spark, data_dir)
    return warehouse.nightly_inventory_refresh(
        spark,
        tables.stock_feed(spark, data_dir),
        tables.feed_lines(spark, data_dir),
        tables.feed_batches(spark, data_dir),
        f"{root}/nightly",
    )


# Reconciliation, segmentation and learned demand.


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's count against the previous count plus units ordered minus units sold."""
    return stock.stock_reconciliation(readings(spark, data_dir))


def store_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment number (0..k-1) of every store, with the measures that describe it."""
    return segmentation.store_clustering(*_with_products(spark, data_dir))


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier dates, save the model, write and return predictions for the held-out dates."""
    root = f"{warehouse.warehouse_root(spark, data_dir)}/demand_model"
    features = forecasting.daily_features(readings(spark, data_dir))
    model = forecasting.fit_demand_model(features, DEMAND_TRAIN_UNTIL)
    token = committed.fresh_token()
    model.save(f"{root}/model/part={token}")
    predictions = forecasting.predict_demand(model, features, DEMAND_HELD_OUT_FROM)
    committed.write_part(predictions, f"{root}/predictions", token)
    committed.commit(spark, root, token, "demand_forecast_model")
    return spark.read.parquet(f"{root}/predictions/part={token}")


def store_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and region: series, readings, stockout rate, mean stock, units sold and days tracked."""
    return kpi.store_kpi_summary(readings(spark, data_dir))


def category_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly turnover per product category: units sold over mean stock of its readings."""
    return turnover.category_turnover(*_with_products(spark, data_dir))
