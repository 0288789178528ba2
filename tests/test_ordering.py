"""Dense ids and running totals do not depend on how the input is partitioned."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators import normalize
from shelfwise.operators.ordering import dense_ids, running_total
from shelfwise.plans import jobs


def test_fact_ids_are_dense(spark, data_root):
    facts = jobs.fact_sales(spark, f"{data_root}/odd")
    stats = facts.agg(F.count("*").alias("n"), F.count_distinct("sale_id").alias("d"), F.min("sale_id"), F.max("sale_id")).first()
    assert stats.n == stats.d == stats[3] and stats[2] == 1


def test_surrogate_keys_ignore_partitioning(spark, data_root):
    readings = jobs.readings(spark, f"{data_root}/odd")
    a = normalize.surrogate_keys(readings.repartition(3))
    b = normalize.surrogate_keys(readings.repartition(11, "product_id"))
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.collect())
    assert rows_a == rows_b
    assert [r[0] for r in rows_a] == list(range(1, len(rows_a) + 1))


def test_ordered_ids_follow_the_order_with_many_equal_rows(spark):
    # A third of the rows are identical copies, as a hot key would be.
    rows = [(i % 7, f"k{i % 5}") for i in range(300)] + [(3, "k3")] * 150
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    numbered = sorted((r.id, r.a, r.b) for r in dense_ids(df, "id", [F.col("a"), F.col("b")]).collect())
    assert [r[0] for r in numbered] == list(range(1, len(rows) + 1))
    assert [(a, b) for _, a, b in numbered] == sorted(rows)


def test_running_total_matches_cumulative_sum(spark):
    rows = [(f"p{i:03d}", (i * 37) % 101) for i in range(250)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = running_total(df, [F.col("v").desc(), F.col("k").asc()], "v", "run").toPandas()
    want = pd.DataFrame(rows, columns=["k", "v"]).sort_values(["v", "k"], ascending=[False, True])
    want["run"] = want["v"].cumsum()
    merged = want.merge(got, on=["k", "v"], suffixes=("", "_got"))
    assert len(merged) == len(rows) and (merged["run"] == merged["run_got"]).all()
