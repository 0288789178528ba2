"""A gated recurrent language model that scores whole documents.

The model is a small recurrent network with gates, trained by truncated
backpropagation.  Its output is factored: it predicts the class of the next
word, then the word within its class.  Common words have learned weights; all
others belong to a class by their ending, within which corpus counts decide.
The state is carried from window to window up to the end of a document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.samples import held_out
from shelfwise.llm.steps import Steps
from shelfwise.llm.words import words_of_texts
from shelfwise.session import stored

CLASSES, CLASS_WORDS, ENDINGS, HIDDEN = 32, 32, 61, 24
WINDOW, LANES, TRAIN_LANES = 32, 512, 128
# Training: tokens lined up at once, the least a task should learn from, the part of
# the texts that the first round takes, and how many tasks' weights are merged at once.
TRAIN_TOKENS, TASK_TOKENS, FIRST_ROUND, MERGED = 500_000, 1_000_000, 10, 32
# Counts of this many of the commonest words go to every task; those of all others are joined.
COMMON_WORDS = 200_000
_GROUP_TOKENS = 4_000_000
_END = np.uint64(0)
_COMMON = CLASSES * CLASS_WORDS


def _tokens(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the words and ends of a few texts at a time, their ending classes, and how many each text has."""
    for words, endings, sizes in words_of_texts(texts):
        ends = np.cumsum(sizes)
        classes = (endings % np.uint64(ENDINGS)).astype(np.int64)
        yield np.insert(words, ends, _END), np.insert(classes, ends, 0), sizes + 1


def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum(sizes).tolist()
    return [values[a:b] for a, b in pairwise([0, *ends])]


@dataclass
class RecurrentModel:
    """Weights of the network; its vocabulary is sorted by hash, with each word's number."""

    hashes: np.ndarray
    numbers: np.ndarray
    weights: dict[str, np.ndarray]

    def inputs(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The number of each common word, or that of its ending class after all of those."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.numbers[at], _COMMON + endings)


def _class_of(inputs: np.ndarray) -> np.ndarray:
    return np.where(inputs < _COMMON, inputs // CLASS_WORDS, inputs - _COMMON + CLASSES)


def _log_softmax(x: np.ndarray, chosen: np.ndarray, with_slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The logarithm of each row's chosen probability, and its slopes.

    The largest bias of every row is 0, so a common shift, where context adds much, is enough.
    """
    highest = x.max(initial=0)
    if highest > 40:
        x -= highest
    rows = np.arange(len(x))
    picked = x[rows, chosen]
    shares = np.exp(x, out=x)
    totals = shares @ np.ones(x.shape[1], dtype=x.dtype)
    if not with_slopes:
        return picked - np.log(totals), None
    shares *= (-1 / totals)[:, None]
    shares[rows, chosen] += 1
    return picked - np.log(totals), shares


def _run(weights: dict, inputs: np.ndarray, fresh: np.ndarray, active: np.ndarray, state: np.ndarray, trace: list | None) -> np.ndarray:
    """Walk through one window; return the state before each token, and leave the last one in ``state``.

    Within a step, values are laid out with one row for each hidden unit, so that every gate
    is one stretch of memory.
    """
    before, at, h2 = np.empty((len(inputs), HIDDEN), dtype=np.float32), 0, 2 * HIDDEN
    stays, carry = (~fresh).astype(np.float32), np.ascontiguousarray(weights["carry"].T)
    for n in active:
        old = state[:, :n] * stays[at : at + n]
        before[at : at + n] = old.T
        given, carried = np.ascontiguousarray(weights["input"].take(inputs[at : at + n], axis=0).T), carry @ old
        gates, new = given[:h2], given[h2:]
        gates += carried[:h2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        new += reset * carried[h2:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((at, n, old, keep, reset, new, carried[h2:]))
        moved = old - new
        moved *= keep
        np.add(moved, new, out=state[:, :n])
        at += n
    return before


def _log_likelihood(weights: dict, before: np.ndarray, inputs: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """The natural logarithm of each token's probability (for an ending class, of the class alone)."""
    classes = _class_of(inputs)
    x = before @ weights["class"]
    x += weights["class_bias"] - weights["class_bias"].max()
    out, error = _log_softmax(x, classes, slopes is not None)
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1)).tolist()
    order = order[: bounds[-1]]
    members = [(k, slice(*ends)) for k, ends in enumerate(pairwise(bounds)) if ends[0] < ends[1]]
    seen, x = before.take(order, axis=0), np.empty((len(order), CLASS_WORDS), dtype=np.float32)
    biases = weights["word_bias"] - weights["word_bias"].max(axis=1, keepdims=True)
    for k, part in members:
        np.matmul(seen[part], weights["word"][k], out=x[part])
        x[part] += biases[k]
    logs, word_error = _log_softmax(x, inputs[order] % CLASS_WORDS, slopes is not None)
    out[order] += logs
    if slopes is None:
        return out, None
    ones = np.ones(len(inputs), dtype=np.float32)
    slopes["class"], slopes["class_bias"] = before.T @ error, ones @ error
    slopes["word"], slopes["word_bias"] = np.zeros_like(weights["word"]), np.zeros_like(weights["word_bias"])
    back, word_back = error @ weights["class"].T, np.empty_like(seen)
    for k, part in members:
        np.matmul(seen[part].T, word_error[part], out=slopes["word"][k])
        np.matmul(word_error[part], weights["word"][k].T, out=word_back[part])
        slopes["word_bias"][k] = ones[part] @ word_error[part]
    back[order] += word_back
    return out, back


def _backpropagate(weights: dict, trace: list, inputs: np.ndarray, fresh: np.ndarray, back: np.ndarray, slopes: dict) -> None:
    """Slopes of the recurrent part over one window, where backpropagation ends."""
    slopes["carry"], h2 = np.zeros_like(weights["carry"]), 2 * HIDDEN
    given, stays = np.empty((len(inputs), 3 * HIDDEN), dtype=np.float32), (~fresh).astype(np.float32)
    later = np.zeros((HIDDEN, trace[0][1]), dtype=np.float32)
    for at, n, old, keep, reset, new, carried in reversed(trace):
        d, through, changed = later[:, :n], np.empty((3 * HIDDEN, n), dtype=np.float32), 1 - keep
        d_keep, d_reset, d_new = through[:HIDDEN], through[HIDDEN:h2], through[h2:]
        changed *= d
        np.subtract(old, new, out=d_keep)
        d_keep *= changed
        d_keep *= keep
        np.multiply(new, new, out=d_new)
        np.subtract(1, d_new, out=d_new)
        d_new *= changed
        np.subtract(1, reset, out=d_reset)
        d_reset *= reset
        d_reset *= carried
        d_reset *= d_new
        given[at : at + n] = through.T
        d_new *= reset
        slopes["carry"] += old @ through.T
        d *= keep
        d += weights["carry"] @ through
        d += back[at : at + n].T
        d *= stays[at : at + n]
    order = np.argsort(inputs.astype(np.uint16), kind="stable")
    used, starts = np.unique(inputs[order], return_index=True)
    slopes["input"] = np.zeros_like(weights["input"])
    # Two neighbouring numbers add up like one complex number, in half the steps.
    pairs = given.take(order, axis=0).view(np.complex64)
    slopes["input"][used] = np.add.reduceat(pairs, starts, axis=0).view(np.float32)


def _lanes(sizes: np.ndarray, n_lanes: int) -> tuple[np.ndarray, Steps]:
    """Queue documents in lanes of about equal length; return their order and the steps through the lanes."""
    loads = [(0, lane) for lane in range(min(n_lanes, len(sizes)))]
    queues: list[list[int]] = [[] for _ in loads]
    for document in np.argsort(-sizes, kind="stable").tolist():
        load, lane = heapq.heappop(loads)
        queues[lane].append(document)
        heapq.heappush(loads, (load + int(sizes[document]), lane))
    return np.concatenate(queues).astype(np.int64), Steps(np.array([sizes[q].sum() for q in queues]))


def _laid_out(documents: list[np.ndarray], n_lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Steps]:
    order, steps = _lanes(np.array([len(d) for d in documents]), n_lanes)
    queued = [documents[i] for i in order]
    inputs, fresh = np.empty(len(steps.place), dtype=np.int64), np.zeros(len(steps.place), dtype=bool)
    inputs[steps.place] = np.concatenate(queued)
    starts = np.cumsum([0] + [len(d) for d in queued[:-1]])
    fresh[steps.place[starts]] = True
    return order, inputs, fresh, steps


def first_model(common: np.ndarray, word_counts: np.ndarray, ending_counts: np.ndarray) -> RecurrentModel:
    """An untrained network for the ``common`` word hashes, commonest first.

    Its biases are the logarithms of the corpus counts (above 0), so it only has to learn what
    context adds.
    """
    order = np.argsort(common)
    rng = np.random.default_rng(4)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    words, endings = word_counts.reshape(CLASSES, CLASS_WORDS).astype(np.float32), ending_counts.astype(np.float32)
    weights = {
        "input": draw(_COMMON + ENDINGS, 3 * HIDDEN), "carry": draw(HIDDEN, 3 * HIDDEN),
        "class": draw(HIDDEN, CLASSES + ENDINGS), "class_bias": np.log(np.concatenate([words.sum(axis=1), endings])),
        "word": draw(CLASSES, HIDDEN, CLASS_WORDS), "word_bias": np.log(words),
    }
    return RecurrentModel(common[order], order, weights)


class Trainer:
    """Fits a copy of a model's weights to one group of documents after another."""

    def __init__(self, model: RecurrentModel, rate: float):
        self.weights = {k: w.copy() for k, w in model.weights.items()}
        self.mean, self.spread = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        self.rate, self.updates, self.tokens = rate, 0, 0

    def learn(self, documents: list[np.ndarray]) -> None:
        """One pass of truncated backpropagation over whole documents, given as model inputs.

        The documents are lined up and cut into lanes of equal length, so a long one is
        learned by several lanes at once.
        """
        line = np.concatenate(documents)
        begins = np.zeros(len(line), dtype=bool)
        begins[np.cumsum([0] + [len(d) for d in documents[:-1]])] = True
        cuts = np.linspace(0, len(line), min(TRAIN_LANES, len(line)) + 1).astype(np.int64)
        begins[cuts[:-1]] = True
        steps = Steps(np.diff(cuts))
        inputs, fresh = np.empty_like(line), np.empty_like(begins)
        inputs[steps.place], fresh[steps.place] = line, begins
        state = np.zeros((HIDDEN, steps.active[0]), dtype=np.float32)
        for t in range(0, len(steps.active), WINDOW):
            active = steps.active[t : t + WINDOW]
            part = slice(steps.first[t], steps.first[t] + active.sum())
            trace, slopes = [], {}
            before = _run(self.weights, inputs[part], fresh[part], active, state, trace)
            _, back = _log_likelihood(self.weights, before, inputs[part], slopes)
            _backpropagate(self.weights, trace, inputs[part], fresh[part], back, slopes)
            self._update(slopes, active.sum())
        self.tokens += len(line)

    def _update(self, slopes: dict, n: int) -> None:
        """Change the weights by the slopes of ``n`` tokens, whose memory is used up."""
        self.updates += 1
        rate, widening = self.rate / (1 - 0.9**self.updates), (1 - 0.99**self.updates) ** -0.5
        for k, slope in slopes.items():
            mean, spread = self.mean[k], self.spread[k]
            slope *= 1 / n
            mean *= 0.9
            mean += 0.1 * slope
            slope *= slope
            slope *= 0.01
            spread *= 0.99
            spread += slope
            step = np.sqrt(spread, out=slope)
            step *= widening
            step += 1e-6
            np.divide(mean, step, out=step)
            step *= rate
            self.weights[k] += step


def _packed(weights: dict) -> bytes:
    return np.concatenate([weights[k].ravel() for k in sorted(weights)]).astype(np.float32).tobytes()


def _unpacked(values: np.ndarray, like: dict) -> dict:
    names = sorted(like)
    ends = np.cumsum([like[k].size for k in names])
    return {k: part.reshape(like[k].shape).copy() for k, part in zip(names, np.split(values, ends[:-1]), strict=True)}


def _mean_weights(trained: DataFrame) -> np.ndarray | None:
    """The mean of all rows' weights, each counting by its tokens.

    Rows are merged a few at a time in tasks, level by level, until so few are left that
    the last merge is small, however many tasks have trained.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, tokens = 0.0, 0
        for batch in batches:
            for weights, n in zip(batch["weights"], batch["tokens"], strict=True):
                total, tokens = total + np.frombuffer(weights, dtype=np.float32) * float(n), tokens + n
        if tokens:
            yield pd.DataFrame({"weights": [(total / tokens).astype(np.float32).tobytes()], "tokens": [tokens]})

    level = stored(trained, "trained-weights")
    while (n := level.count()) > MERGED:
        groups = level.repartition(-(-n // MERGED), F.monotonically_increasing_id())
        level = stored(groups.mapInPandas(merge, level.schema), "trained-weights")
    merged = list(merge([level.toPandas()]))
    return np.frombuffer(merged[0]["weights"][0], dtype=np.float32) if merged else None


def train_model(texts: DataFrame, model: RecurrentModel, n_tokens: int) -> RecurrentModel:
    """Fit ``model`` to all of ``texts`` (text), which have about ``n_tokens`` words and ends.

    Every text is learned once, in tasks that each train their own copy of the weights.  A
    first round takes one text in ``FIRST_ROUND``; its mean weights are what the second
    round, over all others, starts from.  Tasks read several partitions where these are too
    small to learn from on their own.
    """

    def train(batches: Iterator[pd.DataFrame], start: RecurrentModel, rate: float) -> Iterator[pd.DataFrame]:
        trainer, group, size = Trainer(start, rate), [], 0
        for batch in batches:
            for words, endings, sizes in _tokens(batch["text"]):
                for document in _split(start.inputs(words, endings), sizes):
                    group.append(document)
                    size += len(document)
                    if size >= TRAIN_TOKENS:
                        trainer.learn(group)
                        group, size = [], 0
        if group:
            trainer.learn(group)
        if trainer.tokens:
            yield pd.DataFrame({"weights": [_packed(trainer.weights)], "tokens": [trainer.tokens]})

    early = F.pmod(F.xxhash64(F.lit("round"), "text"), F.lit(FIRST_ROUND)) == 0
    for part, share, rate in ((early, 1 / FIRST_ROUND, 0.01), (~early, 1.0, 0.003)):
        tasks = max(1, int(n_tokens * share / TASK_TOKENS))
        run = partial(train, start=model, rate=rate)
        trained = texts.select("text").where(part).coalesce(tasks).mapInPandas(run, "weights binary, tokens long")
        values = _mean_weights(trained)
        if values is not None:
            model = RecurrentModel(model.hashes, model.numbers, _unpacked(values, model.weights))
    return model


def score_documents(model: RecurrentModel, documents: list[np.ndarray]) -> np.ndarray:
    """The natural log-likelihood of whole documents, given as model inputs."""
    order, inputs, fresh, steps = _laid_out(documents, LANES)
    state, logs = np.zeros((HIDDEN, steps.active[0]), dtype=np.float32), np.empty(len(inputs))
    for t in range(0, len(steps.active), WINDOW):
        active = steps.active[t : t + WINDOW]
        part = slice(steps.first[t], steps.first[t] + active.sum())
        before = _run(model.weights, inputs[part], fresh[part], active, state, None)
        logs[part] = _log_likelihood(model.weights, before, inputs[part])[0]
    sizes = np.array([len(documents[i]) for i in order])
    out = np.empty(len(documents))
    out[order] = np.add.reduceat(logs[steps.place], np.cumsum(sizes) - sizes)
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in ``texts`` (text), ends of texts included: word, ending and n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, endings, _ = (np.concatenate(parts) for parts in zip(*_tokens(batch["text"]), strict=True))
            order = np.argsort(words)
            words = words[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            n = np.diff(first, append=len(words))
            yield pd.DataFrame({"word": words[first].view(np.int64), "ending": endings[order[first]], "n": n})

    counted = texts.select("text").mapInPandas(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _commonest(counts: DataFrame, most: int) -> pd.DataFrame:
    """The commonest words, ``most`` at the most, by falling count.

    Words are first counted by the size of their count, in steps of about one percent, so
    that only words above the cut-off are sent to the driver.
    """
    step = F.floor(F.log("n") * 100)
    steps = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    fitting = steps["step"][steps["count"].cumsum() <= most]
    least = int(fitting.min()) if len(fitting) else 1 << 30
    return counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def score_texts(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) with a model that never saw the held-out ones.

    Returns doc_id, held_out (crc32 of doc_id divisible by ``folds``), n_tokens
    (words and one end), n_known (tokens that occur in training texts),
    train_tokens, base_score (of a unigram model with 0.1 added to each count and
    one place for unknown words) and score (of the recurrent model), both as log10
    of the text's probability.

    A null or empty text is its end alone.  Repeated rows get equal scores.  Without
    training documents every word is unknown.  An empty table gives no rows.

    Word counts and training cover all documents that aren't held out.  The commonest words' counts, a
    bounded table, go to every task; the other words of each text are joined with
    their counts, and none of those is common enough to make a hot key.
    """
    rows = documents.select("doc_id", "text")
    training = rows.where(~held_out(folds))
    counts = stored(count_words(training), "word-counts")
    top = _commonest(counts, COMMON_WORDS)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas().set_index("ending")
    mass, common = np.full(ENDINGS, 0.1), top.head(_COMMON)
    mass[by_ending.index] += by_ending["n"] + 0.1 * by_ending["kinds"]
    np.subtract.at(mass, common["ending"], common["n"] + 0.1)

    top_words = top["word"].to_numpy(np.int64).view(np.uint64)
    hashes, word_counts = np.arange(1, _COMMON + 1, dtype=np.uint64), np.full(_COMMON, 0.1)
    hashes[: len(common)], word_counts[: len(common)] = top_words[:_COMMON], common["n"] + 0.1
    model = train_model(training, first_model(hashes, word_counts, np.maximum(mass, 0.1)), total)

    order = np.argsort(top_words)
    known, logs_of_counts = top_words[order], np.log10(top["n"].to_numpy(float) + 0.1)
    known_log, log_mass = logs_of_counts[order], np.log10(np.maximum(mass, 0.1))

    def by_counts(words: np.ndarray, inputs: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
        """What the counts of the commonest words say of each text, and its other words."""
        logs, found = np.zeros(len(words)), inputs < len(common)
        logs[found] = logs_of_counts[inputs[found]]
        others, within = np.flatnonzero(~found), np.zeros(len(words))
        if len(known):
            at = np.minimum(np.searchsorted(known, words[others]), len(known) - 1)
            same = known[at] == words[others]
            found[others[same]], logs[others[same]] = True, known_log[at[same]]
        by_ending = np.flatnonzero(inputs >= _COMMON)
        within[by_ending] = logs[by_ending] - log_mass[inputs[by_ending] - _COMMON]
        starts = np.cumsum(sizes) - sizes
        n_found = np.add.reduceat(found, starts, dtype=np.int64)
        rare = [np.unique(w, return_counts=True) for w in _split(words[~found].view(np.int64), sizes - n_found)]
        return pd.DataFrame({
            "n_tokens": sizes, "n_found": n_found, "base": np.add.reduceat(logs, starts), "score": np.add.reduceat(within, starts),
            "rare": [w for w, _ in rare], "n": [n for _, n in rare],
        })

    @F.pandas_udf("n_tokens long, n_found long, base double, score double, rare array<long>, n array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted, by_network, group, size = [], [], [], 0
            for words, endings, sizes in _tokens(batch):
                inputs = model.inputs(words, endings)
                counted.append(by_counts(words, inputs, sizes))
                group += _split(inputs, sizes)
                size += len(words)
                if size >= _GROUP_TOKENS:
                    by_network.append(score_documents(model, group))
                    group, size = [], 0
            if group:
                by_network.append(score_documents(model, group))
            out = pd.concat(counted, ignore_index=True)
            out["score"] += np.concatenate(by_network) / np.log(10)
            yield out

    scored = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
    scored = stored(scored.select("doc_id", "row", "s.*"), "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "n")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.n").alias("times"))
    # An unknown word counts as log10(0.1) = -1, so only known ones need the join.
    gained = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) + 1)).alias("gain")
    )
    n_rare = F.coalesce("n_rare", F.lit(0))
    rest = F.coalesce("gain", F.lit(0.0)) - (F.col("n_tokens") - F.col("n_found"))
    return scored.drop("rare", "n").join(gained, "row", "left").select(
        "doc_id",
        held_out(folds).alias("held_out"),
        "n_tokens",
        (F.col("n_found") + n_rare).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * float(np.log10(total + 0.1 * (kinds + 1)))).alias("base_score"),
        (F.col("score") + rest).alias("score"),
    )
