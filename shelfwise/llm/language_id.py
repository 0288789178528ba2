"""Language identification with a linear-chain conditional random field.

Each word is scored per language from its affixes, inner letter groups and the
word itself; learned transitions tie neighbouring words together.  Forward-
backward gives every word's probabilities, also where a text switches languages,
and a text's language is the one that most of its words belong to.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.memory import returning
from shelfwise.llm.samples import labelled_sample
from shelfwise.llm.steps import Steps
from shelfwise.llm.words import mix

SAMPLE_DOCUMENTS, SAMPLE_CHARS, SAMPLE_WORDS = 3_750, 100_000, 48
# One in so many sampled documents of each language is not trained on, but shows how well unread text fits.
_FITTING = 5
# This share of them fits well enough to count as text in a known language.
_ACCEPTED = 0.998
UNDETERMINED = "und"
_WORD = re.compile(rb"[a-z\x80-\xff]{1,32}")
_SLOTS = 1 << 16
_STRETCH, _GROUP_WORDS, _KNOWN_WORDS = 1024, 100_000, 200_000


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words, and where each word's begin.

    Features are the groups of two to four bytes of the word between marks, which
    gives its beginnings and ends features of their own, and the whole word.
    """
    data = np.frombuffer(b"".join(b"^" + word + b"$  " for word in words), dtype=np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 4
    starts = np.cumsum(sizes) - sizes
    padded = np.concatenate([data, np.full(3, 0x20, dtype=np.uint64)])
    two = padded[:-3] << np.uint64(8) | padded[1:-2]
    three = two << np.uint64(8) | padded[2:-1]
    groups = np.stack([two, three | np.uint64(1 << 40), three << np.uint64(8) | padded[3:] | np.uint64(1 << 41)], axis=1)
    whole = np.add.reduceat(mix(groups[:, 2] + np.arange(len(data), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)), starts)
    # The two spaces after a word leave room for its own number.
    groups[starts + sizes - 1] = whole[:, None]
    return (mix(groups.ravel()) >> np.uint64(48)).astype(np.int64) % _SLOTS, starts * 3


def forward_backward(scores: np.ndarray, transitions: np.ndarray, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of each transition.

    ``scores`` (word, language) and ``transitions`` are logarithms.
    """
    laid = np.empty_like(scores)
    laid[steps.place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves, ahead = np.exp(transitions), np.empty_like(laid)
    total = None
    for first, n in zip(steps.first, steps.active, strict=True):
        here = laid[first : first + n] if total is None else (total[:n] @ moves) * laid[first : first + n]
        total = here / here.sum(axis=1, keepdims=True)
        ahead[first : first + n] = total
    behind, expected = np.ones((steps.active[0], scores.shape[1])), np.zeros_like(moves)
    both = np.empty_like(laid)
    for t in range(len(steps.active) - 1, -1, -1):
        first, n = steps.first[t], steps.active[t]
        both[first : first + n] = ahead[first : first + n] * behind[:n]
        if t:
            reached = laid[first : first + n] * behind[:n]
            before = ahead[steps.first[t - 1] : steps.first[t - 1] + n]
            norm = np.einsum("ni,ij,nj->n", before, moves, reached)
            expected += (before / norm[:, None]).T @ reached * moves
            behind[:n] = reached @ moves.T
            behind[:n] /= behind[:n].sum(axis=1, keepdims=True)
    both /= both.sum(axis=1, keepdims=True)
    return both[steps.place], expected


@dataclass
class LanguageModel:
    """Feature weights and transition scores of a conditional random field.

    ``typical`` is the mean score per byte of each language's words in its own texts,
    ``spread`` how much single words differ from it, and ``slack`` how much whole
    texts do.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    typical: np.ndarray | None = None
    spread: float = 0.0
    slack: float = np.inf

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        slots, starts = _features(words)
        return np.add.reduceat(self.weights[slots], starts, axis=0)

    def shortfalls(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """How far each word's score is below what is typical, at its length, of the language that it fits best."""
        return (np.outer([len(word) for word in words], self.typical) - scores).min(axis=1)

    def knows(self, words: list[bytes], scores: np.ndarray) -> bool:
        """Whether a text's words fit the learned languages, given its distinct words and their scores; few words may deviate more."""
        if self.typical is None:
            return True
        return bool(self.shortfalls(words, scores).mean() <= self.slack + 3 * self.spread / np.sqrt(len(scores)))


def train_languages(sample: pd.DataFrame, rounds: int = 40) -> LanguageModel | None:
    """Fit a model to ``sample`` (text, label); None if no text has a word.

    Stretches of different documents are put next to each other, so that the
    transitions learn where a text may switch.
    """
    rng = np.random.default_rng(9)
    pieces = [(words, label) for words, label in zip(map(_words, sample["text"]), sample["label"], strict=True) if words]
    if not pieces:
        return None
    languages = sorted({label for _, label in pieces})
    words, labels, lengths = [], [], []
    for at in rng.permutation(len(pieces)):
        found, label = pieces[at]
        start = int(rng.integers(0, max(1, len(found) - SAMPLE_WORDS)))
        stretch = found[start : start + SAMPLE_WORDS]
        words += stretch
        labels += [languages.index(label)] * len(stretch)
        lengths.append(len(stretch))
    joined = np.add.reduceat(lengths, np.arange(0, len(lengths), 2))
    distinct = {word: i for i, word in enumerate(dict.fromkeys(words))}
    number, truth = np.array([distinct[w] for w in words]), np.eye(len(languages))[labels]
    steps = Steps(joined)
    slots, starts = _features(list(distinct))
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(slots))))
    inside = np.ones(len(words), dtype=bool)
    inside[np.cumsum(joined) - joined] = False
    at = np.flatnonzero(inside)
    moved = truth[at - 1].T @ truth[at]

    k = len(languages)
    model = LanguageModel(languages, np.zeros((_SLOTS, k)), np.zeros((k, k)))
    seen, seen_moves = np.full((_SLOTS, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(model.weights[slots], starts, axis=0)
        found, expected = forward_backward(scores[number], model.transitions, steps)
        error = truth - found
        for j in range(k):
            per_word = np.bincount(number, weights=error[:, j], minlength=len(distinct))
            slope = np.bincount(slots, weights=per_word[owner], minlength=_SLOTS) - 0.05 * model.weights[:, j]
            seen[:, j] += slope**2
            model.weights[:, j] += 0.1 * slope / np.sqrt(seen[:, j])
        slope = moved - expected - 0.05 * model.transitions
        seen_moves += slope**2
        model.transitions += 0.3 * slope / np.sqrt(seen_moves)
    return model


def label_words(model: LanguageModel, texts: list[list[bytes]], known: dict[bytes, int], table: list[np.ndarray]) -> list[np.ndarray]:
    """The probabilities of each language for every word of each text.

    ``known`` and ``table`` remember the scores of words from earlier calls.
    """
    new = list({word for words in texts for word in words if word not in known})
    if new:
        size = len(known)
        known.update(zip(new, range(size, size + len(new)), strict=True))
        table.append(model.word_scores(new).astype(np.float32))
        if len(table) > 1:
            table[:] = [np.concatenate(table)]
    number = np.array([known[word] for words in texts for word in words], dtype=np.int64)
    # Texts are labelled in stretches, which bounds the number of steps.
    sizes = [len(words) for words in texts]
    lengths = [min(_STRETCH, size - at) for size in sizes for at in range(0, size, _STRETCH)]
    if not lengths:
        return [np.zeros((0, len(model.languages)))] * len(texts)
    found, _ = forward_backward(table[0][number].astype(np.float64), model.transitions, Steps(np.array(lengths)))
    return np.split(found, np.cumsum(sizes)[:-1])


def calibrate(model: LanguageModel, sample: pd.DataFrame) -> None:
    """Learn from ``sample`` (text, label), which the model was not trained on, how well text in a known language fits."""
    texts = [(words, label) for words, label in zip(map(_words, sample["text"]), sample["label"], strict=True) if words]
    if not texts:
        return
    texts = [(list(dict.fromkeys(words)), label) for words, label in texts]
    scores = [model.word_scores(words) for words, _ in texts]
    # A language without such texts rejects nothing that fits at all.
    model.typical = np.zeros(len(model.languages))
    for k, language in enumerate(model.languages):
        own = [(score[:, k].sum(), sum(map(len, words))) for score, (words, label) in zip(scores, texts, strict=True) if label == language]
        if own:
            total, size = np.sum(own, axis=0)
            model.typical[k] = total / size
    short = [model.shortfalls(words, score) for (words, _), score in zip(texts, scores, strict=True)]
    model.spread = float(np.concatenate(short).std())
    beyond = [one.mean() - 3 * model.spread / np.sqrt(len(one)) for one in short]
    # The sample's worst texts aren't the worst there are, so one standard deviation of texts is added.
    model.slack = max(0.0, float(np.quantile(beyond, _ACCEPTED))) + float(np.std([one.mean() for one in short]))


def identify_language(model: LanguageModel | None) -> Callable[[str], Column]:
    """A column function from a text to a struct of lang_pred, score and known.

    The score is the mean probability of the chosen language over all words.  ``known``
    is false if the words fit no learned language, alone or mixed; lang_pred is then
    only the nearest one.  A model of a single language can't tell others from it.  A
    null text, one without a letter, and every text if there is no model, is ``und``
    with score 0 and not known.
    """

    def answered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, int] = {}
        table: list[np.ndarray] = []
        for texts in batches:
            answers: list[tuple[str, float, bool]] = []
            group: list[list[bytes]] = []
            size = 0
            for i, text in enumerate(texts):
                group.append(_words(text.as_py()) if model else [])
                size += len(group[-1])
                if size >= _GROUP_WORDS or i == len(texts) - 1:
                    if len(known) > _KNOWN_WORDS:
                        known.clear()
                        table.clear()
                    for words, found in zip(group, label_words(model, group, known, table) if model else group, strict=True):
                        if not len(found):
                            answers.append((UNDETERMINED, 0.0, False))
                            continue
                        shares = found.mean(axis=0)
                        best = int(shares.argmax())
                        # Repeated words count once, so that one odd word can't decide.
                        distinct = list(set(words))
                        fits = model.knows(distinct, table[0][[known[word] for word in distinct]])
                        answers.append((model.languages[best], float(shares[best]), fits))
                    group, size = [], 0
            columns = zip(*answers, strict=True) if answers else ([], [], [])
            types = pa.string(), pa.float64(), pa.bool_()
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang_pred", "score", "known"])

    @F.arrow_udf("lang_pred string, score double, known boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return returning(answered(batches))

    def guess(text: str) -> Column:
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
        return F.when(F.col(text).rlike(r"\p{L}"), identify(text)).otherwise(nothing)

    return guess


def fit_languages(documents: DataFrame, folds: int = 5) -> LanguageModel | None:
    """Train and calibrate on at most ``SAMPLE_DOCUMENTS`` documents with a language that are not held out.

    They are spread over the languages, so a rare one is learned from all it has.
    """
    sample = labelled_sample(documents, documents, "lang", folds, SAMPLE_DOCUMENTS, SAMPLE_CHARS, spread=True)
    fitting = sample.groupby("label").cumcount() % _FITTING == _FITTING - 1
    model = train_languages(sample[~fitting])
    if model:
        calibrate(model, sample[fitting])
    return model
