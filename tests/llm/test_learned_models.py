"""Held-out accuracy of the learned models, on texts made up for these tests."""

from __future__ import annotations

import collections
import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_id, recurrent_lm, words
from shelfwise.llm.language_id import fit_languages, identify_language, label_words, train_languages
from shelfwise.llm.recurrent_lm import score_texts
from shelfwise.llm.toxicity import fit_toxicity, toxicity_score, train_toxicity

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ung", "er", "ei"], "cc": ["eau", "oi", "lle", "que"]}
DOCUMENTS = "doc_id long, text string, lang string, score string"


def prose(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows, toxic = [], {}
    for i in range(500):
        lang = ("aa", "bb", "cc")[i % 3]
        words = prose(rng, lang, rng.randint(5, 60))
        toxic[i] = int(i % 4 == 0)
        if toxic[i]:
            words[rng.randrange(len(words))] = "grumblo" + rng.choice(SYLLABLES[lang])
        rows.append((i, " ".join(words), lang, "x"))
    return rows, toxic


def out(i, folds):
    return zlib.crc32(str(i).encode()) % folds == 0


def test_toxicity_of_held_out_texts(spark, texts):
    rows, toxic = texts
    documents = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", None, "x"), (902, "z " * 100_000, None, "x")], DOCUMENTS)
    labels = spark.createDataFrame([*toxic.items(), (None, 1), (3, None)], "doc_id long, toxic int")
    found = {r[0]: r[1] for r in documents.select("doc_id", toxicity_score(fit_toxicity(documents, labels))("text")).collect()}
    assert len(found) == 503 and all(0 <= s <= 1 for s in found.values())
    held = [i for i in toxic if out(i, 5)]
    assert sum((found[i] >= 0.5) == toxic[i] for i in held) >= 0.95 * len(held)
    assert max(found[900], found[901], found[902]) < 0.5
    nothing = fit_toxicity(documents, labels.limit(0))
    assert documents.select(toxicity_score(nothing)("text").alias("s")).where("s = 0").count() == 503


@pytest.mark.parametrize(("size", "count"), [(3, 10), (7, 60)])
def test_short_and_rare_insults_are_learned(size, count):
    # The insults are random letters, made up for this test.
    rng = random.Random(8)
    insults = ["".join(rng.choices("bdfgjpvwxyz", k=size)) for _ in range(count)]

    def sample(n):
        rows = [(prose(rng, "aa", 40), int(i % 5 == 0)) for i in range(n)]
        return [(" ".join(words + rng.choices(insults, k=3) * label), label) for words, label in rows]

    model = train_toxicity(pd.DataFrame(sample(1500), columns=["text", "label"]))
    new = sample(400)
    gains = model.gains()
    found = [(gains(text.encode().split()) >= model.least_gain).any() for text, _ in new]
    assert sum(hit for hit, (_, label) in zip(found, new, strict=True) if label) >= 76
    assert sum(hit for hit, (_, label) in zip(found, new, strict=True) if not label) <= 6


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 200)
    rng = random.Random(4)
    rows = [(i, " ".join(prose(rng, lang, 30)), lang, "x") for i, lang in enumerate(["aa", "bb"] * 2000 + ["cc"] * 20)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = documents.where("doc_id >= 4000").select(identify_language(fit_languages(documents))("text").alias("f")).collect()
    assert [(r.f.lang_pred, r.f.known) for r in found] == [("cc", True)] * 20


def test_the_commonest_words_are_cut_off_by_their_counts(spark):
    counts = spark.range(1, 1001).select(F.col("id").alias("word"), (10_000 / F.col("id")).cast("long").alias("n")).repartition(40)
    assert recurrent_lm._commonest(counts, 2000)["word"].tolist() == list(range(1, 1001))
    few = recurrent_lm._commonest(counts, 100)["word"].tolist()
    assert few == list(range(1, len(few) + 1)) and 90 <= len(few) <= 100


def test_language_of_held_out_texts(spark, texts):
    rows, _ = texts
    documents = spark.createDataFrame([*rows, (900, None, "aa", "x"), (901, "12 !", "aa", "x"), (902, "karo " * 50_000, None, "x")], DOCUMENTS)
    found = {r.doc_id: r.f for r in documents.select("doc_id", identify_language(fit_languages(documents))("text").alias("f")).collect()}
    held = [r for r in rows if out(r[0], 5)]
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in held) >= 0.95 * len(held)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "aa"]
    none = documents.limit(0)
    assert none.select(identify_language(fit_languages(none))("text")).count() == 0


def test_texts_in_a_language_never_learned_are_not_known(spark, texts):
    rng = random.Random(8)
    strange = ["zwo", "pfy", "xin", "hjd"]
    learned = [row for row in texts[0] if row[2] != "cc"]
    mixed = [(1000 + i, " ".join(prose(rng, "aa", 20) + prose(rng, "bb", 20)), None, "x") for i in range(20)]
    unseen = [(2000 + i, " ".join(prose(rng, "cc", 40)), None, "x") for i in range(20)]
    junk = [(3000 + i, " ".join("".join(rng.choices(strange, k=3)) for _ in range(40)), None, "x") for i in range(20)]
    documents = spark.createDataFrame([*learned, *mixed, *unseen, *junk], DOCUMENTS)
    found = {r[0]: r[1] for r in documents.select("doc_id", identify_language(fit_languages(documents))("text")["known"]).collect()}
    held = [i for i, *_ in learned if out(i, 5)]
    assert sum(found[i] for i in held) >= 0.97 * len(held)
    assert all(found[i] for i, *_ in mixed)
    assert not any(found[i] for i, *_ in unseen + junk)


def test_words_are_labelled_where_a_text_switches(texts):
    import pandas as pd

    rows, _ = texts
    model = train_languages(pd.DataFrame({"text": [r[1] for r in rows], "label": [r[2] for r in rows]}))
    rng = random.Random(6)
    mixed = prose(rng, "aa", 30) + prose(rng, "cc", 30)
    (found,) = label_words(model, [[w.encode() for w in mixed]], {}, [])
    right = [model.languages[k] for k in found.argmax(axis=1)]
    assert sum(a == b for a, b in zip(right, ["aa"] * 30 + ["cc"] * 30, strict=True)) >= 57


def test_language_model_counts_exactly_and_beats_unigrams(spark, texts, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "COMMON_WORDS", 100)
    rows = [*texts[0], (900, None, None, "x"), (901, "Unseen \x85word " * 3, None, "x"), (901, "Unseen \x85word " * 3, None, "x")]
    found = score_texts(spark.createDataFrame(rows, DOCUMENTS)).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = collections.Counter(t for i, text, *_ in rows if not out(i, 10) for t in tokens(text))
    total, base = sum(counts.values()), {}
    for i, text, *_ in rows:
        base[i] = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))
    assert len(found) == len(rows)
    for r in found:
        own = tokens(dict((i, t) for i, t, *_ in rows)[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out(r.doc_id, 10), len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base[r.doc_id])
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_short_texts_are_hashed_together(monkeypatch):
    """Their words are those of each text alone, found in far fewer steps than there are texts."""
    texts = ["", None, " \t", "one", " Two  words ", "\x85 \u00e9t\u00e9 \x00", *(f"text {i} of many" for i in range(5000)), "long " * 300_000, "x" * 200_000, "end"]
    alone = [words.words_and_endings(text) for text in texts]
    steps, hashed = [], words._slice_hashes
    monkeypatch.setattr(words, "_slice_hashes", lambda data: steps.append(1) or hashed(data))
    found, endings, sizes = (np.concatenate(parts) for parts in zip(*words.words_of_texts(texts), strict=True))
    assert sizes.tolist() == [len(w) for w, _ in alone] and len(steps) < 50
    assert (found == np.concatenate([w for w, _ in alone])).all() and (endings == np.concatenate([e for _, e in alone])).all()


def test_slopes_of_the_network_match_small_changes_of_its_weights():
    weights = {k: w.astype(float) for k, w in untrained().weights.items()}
    inputs, fresh, active = np.array([3, 40, 1030, 3, 7, 1023]), np.array([1, 1, 0, 0, 1, 0], dtype=bool), [2, 2, 2]

    def run(slopes=None):
        trace = None if slopes is None else []
        before = recurrent_lm._run(weights, inputs, fresh, active, np.zeros((recurrent_lm.HIDDEN, 2)), trace)
        logs, back = recurrent_lm._log_likelihood(weights, before, inputs, slopes)
        if slopes is not None:
            recurrent_lm._backpropagate(weights, trace, inputs, fresh, back, slopes)
        return logs.sum()

    slopes = {}
    run(slopes)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        was = weights[name][at]
        weights[name][at] = was + 0.05
        above = run()
        weights[name][at] = was - 0.05
        assert (above - run()) / 0.1 == pytest.approx(slope[at], rel=0.02, abs=1e-3)
        weights[name][at] = was


def untrained():
    return recurrent_lm.first_model(np.arange(1, 1025, dtype=np.uint64), np.ones(1024), np.ones(recurrent_lm.ENDINGS))


def test_probabilities_of_the_network_add_up_to_one():
    trainer = recurrent_lm.Trainer(untrained(), 0.01)
    trainer.learn([np.arange(300) % 7, np.arange(50) * 20])
    state = np.random.default_rng(0).normal(size=(1, recurrent_lm.HIDDEN)).astype(np.float32)
    outcomes = np.arange(1024 + recurrent_lm.ENDINGS)
    logs, _ = recurrent_lm._log_likelihood(trainer.weights, np.repeat(state, len(outcomes), axis=0), outcomes)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_weights_of_many_tasks_are_averaged_by_their_tokens(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "MERGED", 4)
    trained = [(np.array([i, -i, 1], dtype=np.float32).tobytes(), i) for i in range(1, 50)]
    found = recurrent_lm._mean_weights(spark.createDataFrame(trained, "weights binary, tokens long").repartition(9))
    assert found == pytest.approx([33, -33, 1], rel=1e-5)
    assert recurrent_lm._mean_weights(spark.createDataFrame([], "weights binary, tokens long")) is None


def test_long_texts_teach_the_network_too(spark):
    """A phrase that training texts of over 100,000 characters alone hold is expected in new texts."""
    rng = random.Random(3)
    common, phrase = prose(rng, "aa", 30), "one two three four five six seven eight "
    ids = iter(range(10_000))
    learned, new = ((i for i in ids if not out(i, 10)), [i for i in range(10_000, 10_300) if out(i, 10)])
    rows = [(next(learned), " ".join(rng.choices(common, k=40))) for _ in range(2000)]
    rows += [(next(learned), f"{n} " + phrase * 2600) for n in range(30)] + [(i, phrase * 5) for i in new]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).where("doc_id >= 10000").collect()
    assert len(found) == len(new) > 10
    assert sum(r.score for r in found) > 0.5 * sum(r.base_score for r in found)
