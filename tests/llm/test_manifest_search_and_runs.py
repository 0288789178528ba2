"""Manifests, nearest neighbours and periodic runs against brute force, on rows made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import adaptive_scan
from shelfwise.llm.adaptive_scan import nearest_neighbours
from shelfwise.llm.merkle_manifest import folded, record_digest, seal
from shelfwise.llm.periodic_runs import collapsed, find_runs

LEAVES = "group string, key long, leaf string, changed string, tree string, root int"
VECTORS = "vec_id long, embedding array<float>, label int, score string"
DOCUMENTS = "doc_id long, text string, runs string, key int, period int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_record_digest_names_nulls_and_lengths(spark):
    row = spark.createDataFrame([(7, None, "é:1"), (None, "", "")], "a long, b string, c string")
    found = [r[0] for r in row.select(record_digest("a", "b", "c")).collect()]
    assert found == [digest("1:7-4:é:1"), digest("-0:0:")]


def test_manifest_versions_equal_rebuilt_trees(spark):
    # Groups of one leaf, of several blocks and with a null name; keys repeat and can be null.
    sizes = {None: 9, "a": 1, "b": 1100, "é": 64}
    rows = [(g, i // 2 if g == "é" else i, digest(f"{g}{i}"), None) for g, n in sizes.items() for i in range(n)]
    rows += [("b", None, digest("no key"), None)]
    changed = {3, 9, 10, 500, 1109, 1150}
    rows = [(g, k, leaf, digest("new" + leaf) if i in changed else None) for i, (g, k, leaf, _) in enumerate(rows)]
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), -1 if r[1] is None else r[1], r[2]))

    def table_root(leaves):
        names = [r[0] for r in order]
        return tree_root([tree_root([leaf for leaf, name in zip(leaves, names, strict=True) if name == g]) for g in sizes])

    root = table_root([r[2] for r in order])
    shuffled = random.Random(1).sample(rows, len(rows))
    found = seal(spark.createDataFrame([(*r, "x", 1) for r in shuffled], LEAVES)).withColumn("again", folded("leaf")).collect()
    assert sorted(r.leaf for r in found) == sorted(r[2] for r in rows)
    assert {r.root for r in found} == {r.again for r in found} == {root}
    versions = {r.leaf: r.version for r in found if r.version}
    assert len(versions) == len(changed)
    for at, (_, _, leaf, new) in enumerate(order):
        if new:
            leaves = [r[2] for r in order]
            leaves[at] = new
            assert versions[leaf][0] == new
            assert versions[leaf][-1] == table_root(leaves) != root


def test_manifest_of_one_leaf_and_of_nothing(spark):
    one = seal(spark.createDataFrame([(None, None, digest("x"), None, None, None)], LEAVES)).first()
    assert one.leaf == one.subroot == one.root and one.left == [] and one.version is None
    assert seal(spark.createDataFrame([], LEAVES)).count() == 0


def neighbours(rows, query, k=10):
    """The nearest other rows by brute force."""
    vectors = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows}
    near = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return near[:k]


def test_neighbours_equal_brute_force_on_clusters_copies_and_odd_rows(spark, monkeypatch):
    # Small shelves, so that lists are split and several calls answer one query.
    monkeypatch.setattr(adaptive_scan, "_SHELF_ROWS", 64)
    monkeypatch.setattr(adaptive_scan, "_SHELF_QUERIES", 8)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 20))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + rng.standard_normal(20) * 0.05)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(100)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] * 20, [None] * 20]
    other = [(900, [1.0, 2.0]), (901, [1.0, 3.0]), (902, [0.5, 2.0])]
    table = [(i, v, 0, "x") for i, v in [*rows, *rows[:5], *other, *((800 + i, v) for i, v in enumerate(odd))]]
    table.append((None, rows[0][1], 0, "x"))
    frame = spark.createDataFrame(table, VECTORS)
    found = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 20 = 0 or vec_id > 790")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    asked = [i for i, _ in rows if i % 20 == 0]
    assert set(found) == {*asked, 900, 901, 902}
    want = {i: neighbours(rows, i) for i in asked}
    assert all(len(found[i]) == 10 for i in asked)
    assert sum(len(set(found[i]) & set(want[i])) for i in asked) >= 0.95 * 10 * len(asked)
    # Copies of one vector are all at distance 0, smallest vec_id first.
    assert found[620] == [(0.0, i) for i in (0, *range(600, 609))]
    assert [i for _, i in found[900]] == [902, 901]
    empty = spark.createDataFrame([], VECTORS)
    assert nearest_neighbours(empty, empty).count() == 0 == nearest_neighbours(frame, empty).count()


def test_survivors_hold_all_that_is_near():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((5000, 64))
    distances = adaptive_scan.exact_distances(vectors, vectors[0])
    reach = np.sort(distances)[40]
    alive = adaptive_scan.survivors(vectors @ adaptive_scan.rotation(64), vectors[0] @ adaptive_scan.rotation(64), reach)
    near = set(np.flatnonzero(distances <= reach))
    assert len(near & set(alive)) >= 0.97 * len(near)
    assert len(alive) == len(near & set(alive))


def runs_of(words):
    """All runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((*run, period) for run, period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "A a A a A a A a", "a " * 5, "a " * 6, "x\x0by\x0by\x0by y y\ry", "  " * 7]
    for i in range(400):
        words = []
        while len(words) < i % 90:
            words += rng.choices("ab" if i % 3 else "abcdefg", k=rng.randrange(1, 9)) * rng.choice([1, 1, 4, 5, 9])
        texts.append(" ".join(words))
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[20], (None, texts[30], "x", 1, 2), (None, texts[31], "x", 1, 2), (40, texts[50], "x", 1, 2)]
    found = find_runs(spark.createDataFrame(rows, DOCUMENTS)).withColumn("short", collapsed("text", "runs")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = [w.decode() for w in (r.text or "").encode().split()]
        want = runs_of(words)
        assert [tuple(run) for run in r.runs] == want, r.text
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.short == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_runs(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_runs_of_long_texts_are_stitched_from_many_tiles(spark):
    rng = random.Random(5)
    plain = [str(rng.random()) for _ in range(30_000)]
    loop = [str(i) for i in range(40_000)]
    words = plain + ["so"] * 150_000 + plain[:7] * 30_000 + loop * 5 + plain
    run = find_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).select(F.inline("runs"))
    assert [tuple(r) for r in run.collect()] == [(30_000, 150_000, 1), (180_000, 210_000, 7), (390_000, 200_000, 40_000)]
