"""The pipeline keeps clean documents and drops the rest; all texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choices(["ka", "ro", "mi", "tu", "sel"], k=3)) for _ in range(n))
    clean = [(i, words(40), "aa", "s", 0) for i in range(100)]
    toxic = [(200 + i, words(20) + " grumbloka " + words(5), "aa", "s", 0) for i in range(40)]
    item = words(20)
    others = [(300, clean[0][1], "aa", "s", 0), (301, f"{words(9)} {item}", "aa", "s", 0), (302, None, None, None, None), (303, "12", "aa", "s", 0), clean[1]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + toxic + others, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i, *_ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in found.where("piece = 0").collect()) == list(range(100))
    assert all(len(r.ids) == r.length and r.ids[-1] == 0 for r in found.collect())
