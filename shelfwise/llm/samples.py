"""Bounded training samples and the split into learned and held-out documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(folds: int) -> Column:
    """Whether crc32 of doc_id as text is divisible by ``folds``; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, size: int, max_chars: int, spread: bool = False) -> pd.DataFrame:
    """At most ``size`` documents that are not held out, as text and label.

    ``labels`` has doc_id and ``label``; rows with a null in either are skipped, and
    one label is kept per doc_id.  The documents are picked by a hash of their id,
    and those over ``max_chars`` characters are left out, so the sample fits in the
    driver whatever the size of the tables.  With ``spread``, every label gives equally
    many as far as it has them.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna().where(~held_out(folds))
    picked, order = known.groupBy("doc_id").agg(F.min("label").alias("label")), [F.xxhash64("doc_id"), F.col("doc_id")]
    if spread:
        place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        picked, order = picked.withColumn("place", place).where(F.col("place") <= size), [F.col("place"), *order]
    picked = picked.orderBy(*order).limit(size).select("doc_id", "label")
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    found = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toPandas()
    return found.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
