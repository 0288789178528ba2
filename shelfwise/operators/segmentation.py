"""Store segments from category sales mix and demand pattern (k-means in Spark ML).

Each store is described by the share of its units sold in every category
(the product dimension's category), and by its demand pattern: mean daily
units, their coefficient of variation, the weekend share and the promotion
share of units.  Features are standardised and clustered with k-means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.readings import with_category
from shelfwise.session import stored

PATTERN_FEATURES = ["mean_daily_units", "cv_daily_units", "weekend_share", "promo_share"]


def store_profiles(readings: DataFrame, products: DataFrame) -> DataFrame:
    """One row per store: category shares (one column per category) and demand-pattern measures."""
    per_product = readings.groupBy("store_id", "product_id").agg(
        F.sum(F.coalesce("units_sold", F.lit(0))).alias("units")
    )
    by_category = with_category(per_product, products).withColumn(
        "category", F.coalesce("category", F.lit("unknown"))
    )
    store_total = F.sum("units").over(Window.partitionBy("store_id"))
    # Names of the share columns, shares and largest share are all read from this small table.
    long = stored(
        by_category.groupBy("store_id", "category")
        .agg(F.sum("units").alias("units"))
        .withColumn("share", F.when(store_total > 0, F.col("units") / store_total).otherwise(F.lit(0.0))),
        "category-shares",
    )
    top = long.groupBy("store_id").agg(
        F.min_by("category", F.struct(F.negative("share"), "category")).alias("top_category"),
        F.max("share").alias("top_category_share"),
    )
    # Category text may hold quotes and commas; share columns are named by a hash of it.
    shares = (
        long.withColumn("key", F.concat(F.lit("share_"), F.substring(F.sha2("category", 256), 1, 16)))
        .groupBy("store_id")
        .pivot("key")
        .agg(F.first("share"))
        .fillna(0.0)
    )
    daily = readings.groupBy("store_id", "date").agg(
        F.sum(F.coalesce("units_sold", F.lit(0))).alias("units"),
        F.sum(F.when(F.coalesce("holiday_promotion", F.lit(False)), F.coalesce("units_sold", F.lit(0)))).alias("promo"),
    )
    weekend = F.dayofweek("date").isin(1, 7)
    pattern = daily.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.sum("units").alias("total_units"),
        F.avg("units").alias("mean_daily_units"),
        F.coalesce(F.stddev_samp("units") / F.when(F.avg("units") > 0, F.avg("units")), F.lit(0.0)).alias(
            "cv_daily_units"
        ),
        F.coalesce(F.sum(F.when(weekend, F.col("units"))) / F.when(F.sum("units") > 0, F.sum("units")), F.lit(0.0)).alias(
            "weekend_share"
        ),
        F.coalesce(F.sum("promo") / F.when(F.sum("units") > 0, F.sum("units")), F.lit(0.0)).alias("promo_share"),
    )
    return pattern.join(top, "store_id", "inner").join(shares, "store_id", "inner")


def store_clustering(readings: DataFrame, products: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Segment number (0..k-1) of every store, with the measures that describe it."""
    # Scaling and clustering read the profiles again and again: one row per store, not all readings.
    profiles = stored(store_profiles(readings, products), "store-profiles")
    share_cols = [c for c in profiles.columns if c.startswith("share_")]
    assembler = VectorAssembler(inputCols=PATTERN_FEATURES + share_cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    n_stores = profiles.count()
    kmeans = KMeans(k=max(1, min(k, n_stores)), seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select(
        "store_id",
        F.col("segment").cast("int").alias("segment"),
        "n_dates",
        F.col("total_units").cast("long").alias("total_units"),
        *PATTERN_FEATURES,
        "top_category",
        "top_category_share",
    )
