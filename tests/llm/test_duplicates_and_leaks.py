"""Near duplicates and benchmark leaks against brute force, on rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.llm import minhash_dedup
from shelfwise.llm.components import connected_components
from shelfwise.llm.decontamination import find_passages
from shelfwise.llm.embedding_dedup import near_duplicate_vectors
from shelfwise.llm.minhash_dedup import near_duplicates

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"
DOCUMENTS = "doc_id long, text string, class string"


def groups(ids, links):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 50 + i) for i in range(10)] + [(99, 99), (20, 19), (30, 31)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    want = groups({i for link in links for i in link}, links)
    assert found == {i: c for i, c in want.items() if i != 99}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = [centres[i % 12] + rng.standard_normal(16) * 0.1 * (i % 4) for i in range(150)] + [centres[0]] * 5
    rows = [(i, [float(x) for x in np.float32(v)], i % 12 % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0]]
    rows += [(200 + i, v, 0, "x") for i, v in enumerate(odd)] + [(300, rows[0][1], None, "x"), (301, rows[0][1], 5, "x")]
    unit = np.array([r[1] for r in rows[:155]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:155]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None]) & ~np.eye(155, dtype=bool)
    root = groups([r[0] for r in rows], np.argwhere(linked))
    counts = {i: int(n) for i, n in enumerate(linked.sum(axis=1))}
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == [(i, counts.get(i, 0), root[i], root[i] == i) for i in sorted(root)]
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 85)])
def test_document_links_equal_brute_force(spark, width, percent):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = words(rng, 80)
        for copy in range(10):
            changed = list(base)
            for _ in range(copy // 2):
                changed[rng.randrange(80)] = "new"
            texts.append(" ".join(changed))
    texts += ["", None, "  \t", "one two", "ONE\ntwo", "one", "two one", " ".join(words(rng, 30_000)), texts[0].upper()]
    rows = [(1000 - i, text, "x") for i, text in enumerate(texts)]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets = {i: shingles(text) for i, text, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = groups(list(sets), links)
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), width, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [(i, len(sets[i]), root[i], root[i] == i) for i in sorted(sets)]
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_texts_reach_their_python_step_without_another_before_it(spark, monkeypatch):
    # Each core would need a second Python worker for that, and its memory.
    plans, per_text = [], minhash_dedup.per_text

    def watched(documents, *rest):
        plans.append(documents._jdf.queryExecution().executedPlan().toString())
        return per_text(documents, *rest)

    monkeypatch.setattr(minhash_dedup, "per_text", watched)
    text = " ".join(words(random.Random(4), 40))
    rows = [(1, text), (2, text + " end"), (3, "alone in this table of made up texts"), (None, text)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == {1: 1, 2: 1, 3: 3}
    assert len(plans) == 2 and not any("Python" in plan for plan in plans)


def test_benchmark_passages_are_found_within_the_edit_budget(spark):
    rng = random.Random(3)
    items = [" ".join(words(rng, 20)) for _ in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    near = items[1][:40] + "X" + items[1][42:80] + items[1][81:]
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(items[2].split()))
    filler = " ".join(words(rng, 5000))
    texts = [f"é {items[0].upper()} b", f"{filler}\n{near} {filler}", far, items[3].replace(" ", " \n "), None, "", "short", f"{items[4]} {filler} {items[4]}", items[0][:60]]
    found = find_passages(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (3, 3), (7, 4), (7, 4)]
    assert texts[0][found[0].start : found[0].end] == items[0].upper()
    assert find_passages(spark.createDataFrame([(1, items[0], "x")], DOCUMENTS), benchmark.limit(0)).count() == 0


def test_groups_larger_than_a_block_equal_brute_force(spark):
    rng = random.Random(6)
    # More than 1,024 different near copies, in a chain whose ends are unlike each other, and one long family that weighs as much.
    base, texts = words(rng, 60), []
    for i in range(1500):
        base[i % 60] = f"w{i}"
        texts.append(" ".join(base))
    long = words(rng, 40_000)
    for i in range(30):
        long[rng.randrange(40_000)] = f"v{i}"
        texts.append(" ".join(long))
    texts += [" ".join(words(rng, 60)) for _ in range(20)]
    found = near_duplicates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)).collect()
    want = {i: 0 if i < 1500 else 1500 if i < 1530 else i for i in range(len(texts))}
    assert {r.doc_id: r.component_id for r in found} == want

    centre = np.random.default_rng(3).standard_normal(16)
    vectors = [[float(x) for x in centre + np.random.default_rng(i).standard_normal(16) * 0.02] for i in range(1300)]
    linked = near_duplicate_vectors(spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], VECTORS)).collect()
    assert {(r.n_links, r.component_id) for r in linked} == {(1299, 0)}
