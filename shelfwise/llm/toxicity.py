"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
Text that the toxic dictionary compresses better than the ordinary one is close
to toxic text.  The compared windows are words: each is written as one 4-byte code
per prefix and one for its end, so that a word sharing its beginning with a known one
compresses clearly, and by an amount that grows with what they share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfwise.llm.memory import returning
from shelfwise.llm.samples import labelled_sample
from shelfwise.llm.words import mix

SAMPLE_DOCUMENTS, SAMPLE_CHARS = 6_000, 100_000
ORDINARY_BYTES, TOXIC_BYTES = 262_144, 65_536
_WINDOW = re.compile(rb"[a-z\x80-\xff]{1,32}")
# A word or a beginning tells toxic text if several toxic texts have it, and it is that much rarer elsewhere.
_LEAST_PREFIX, _LEAST_DOCUMENTS, _LEAST_RATIO = 4, 3, 10
_KNOWN_WINDOWS = 200_000

_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(33)], dtype=np.uint64)


def _windows(text: str | None) -> list[bytes]:
    return _WINDOW.findall((text or "").encode().lower())


def _prefix_codes(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 32-bit code for every prefix of every window and for its end; where each window starts and how many it has."""
    data = np.frombuffer(b"".join([window + b"$" for window in windows]), dtype=np.uint8)
    sizes = np.fromiter(map(len, windows), dtype=np.int64, count=len(windows)) + 1
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * _POWERS[place], dtype=np.uint64)])
    codes = mix(sums[1:] - np.repeat(sums[starts], sizes)) >> np.uint64(32)
    return codes.astype("<u4"), starts, sizes


def _lengths(windows: list[bytes], compressor: zstandard.ZstdCompressor) -> np.ndarray:
    codes, starts, sizes = _prefix_codes(windows)
    segments = np.stack([starts * 4, sizes * 4], axis=1).astype(np.uint64)
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(codes.tobytes(), segments.tobytes()), threads=1)
    return np.array([len(packed[i]) for i in range(len(packed))])


def _dictionary(windows: list[bytes], size: int) -> bytes:
    """Train a dictionary: the most common windows, the commonest at the end, where matches are cheapest."""
    ranked = sorted(Counter(windows).items(), key=lambda item: (-item[1], item[0]))
    codes, starts, _ = _prefix_codes([window for window, _ in ranked[: size // 4]])
    kept = [window for (window, _), start in zip(ranked, starts, strict=False) if 4 * (start + len(window) + 1) <= size]
    return _prefix_codes(kept[::-1])[0].tobytes()


@dataclass
class ToxicityModel:
    """Two dictionaries, the least gain that counts as a hit, and the weights that turn hits into a score."""

    ordinary: bytes
    toxic: bytes
    least_gain: int
    weights: np.ndarray

    def gains(self) -> Callable[[list[bytes]], np.ndarray]:
        """A function giving the bytes that the toxic dictionary saves over the ordinary one, per window."""
        settings = zstandard.ZstdCompressionParameters(
            compression_level=1, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
        )
        pair = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)
            for d in (self.ordinary, self.toxic)
        ]
        return lambda windows: _lengths(windows, pair[0]) - _lengths(windows, pair[1])


def _evidence(hits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """What the score is computed from: hits, and hits per thousand windows."""
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.log1p(1000 * hits / np.maximum(windows, 1))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a slightly regularised logistic regression by Newton's method, and its loss."""
    weights, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights = weights - np.linalg.solve(hessian, x.T @ (p - y) + ridge @ weights)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), 1e-6, 1 - 1e-6)
    return weights, float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum())


def _telling(texts: list[list[bytes]], toxic: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Windows to train on: those of ordinary texts, and those whose beginning is much more common in toxic texts."""
    common = []
    for kind in (False, True):
        seen = {}
        for windows in (w for w, t in zip(texts, toxic, strict=True) if t == kind and w):
            codes, starts, sizes = _prefix_codes(windows)
            ends = np.append(starts[1:], len(codes)) - 1
            # Near copies mostly share the smallest hash of three words in a row, and the first of them stands for all.
            rows = codes[ends].astype(np.uint64)
            rows = rows if len(rows) < 3 else mix(mix(rows[:-2]) + rows[1:-1]) + rows[2:]
            copy = int(mix(rows).min())
            if copy not in seen:
                counted = np.arange(len(codes)) - np.repeat(starts, sizes) >= _LEAST_PREFIX - 1
                counted[ends] = True
                seen[copy] = np.unique(codes[counted])
        common.append((*np.unique(np.concatenate(list(seen.values())), return_counts=True), len(seen)))
    (ordinary, n_ordinary, all_ordinary), (codes, n_toxic, all_toxic) = common
    at = np.minimum(np.searchsorted(ordinary, codes), max(len(ordinary) - 1, 0))
    usual = np.where(ordinary[at] == codes, n_ordinary[at], 0) if len(ordinary) else np.zeros(len(codes))
    ratio = (n_toxic / max(all_toxic, 1)) / ((usual + 0.5) / max(all_ordinary, 1))
    telling = codes[(n_toxic >= _LEAST_DOCUMENTS) & (ratio >= _LEAST_RATIO)]
    chosen = []
    for windows in (w for w, t in zip(texts, toxic, strict=True) if t and w):
        found, starts, _ = _prefix_codes(windows)
        chosen += [w for w, hit in zip(windows, np.logical_or.reduceat(np.isin(found, telling), starts), strict=True) if hit]
    return [w for words, t in zip(texts, toxic, strict=True) if not t for w in set(words)], chosen


def train_toxicity(sample: pd.DataFrame) -> ToxicityModel | None:
    """Fit a model to ``sample`` (text, label 0 or 1); None if either kind or anything telling is missing."""
    # Equal windows share one object, which keeps the sample small in memory.
    shared: dict[bytes, bytes] = {}
    texts = [[shared.setdefault(w, w) for w in _windows(text)] for text in sample["text"]]
    toxic = sample["label"].to_numpy() == 1
    if not any(w for w, t in zip(texts, toxic, strict=True) if t) or not any(w for w, t in zip(texts, toxic, strict=True) if not t):
        return None
    ordinary, telling = _telling(texts, toxic)
    if not telling:
        return None
    model = ToxicityModel(_dictionary(ordinary, ORDINARY_BYTES), _dictionary(telling, TOXIC_BYTES), 0, np.zeros(3))
    distinct = sorted({w for words in texts for w in words})
    gain = dict(zip(distinct, model.gains()(distinct).tolist(), strict=True))
    gains, sizes = [np.array([gain[w] for w in words]) for words in texts], np.array([len(words) for words in texts])
    best = None
    for least in range(4, 17):
        hits = np.array([(g >= least).sum() for g in gains])
        weights, loss = _logistic(_evidence(hits, sizes), toxic.astype(float))
        if best is None or loss < best:
            best, model.least_gain, model.weights = loss, least, weights
    return model


def toxicity_score(model: ToxicityModel | None) -> Callable[[str], Column]:
    """A column function from a text to its score between 0 and 1.

    All windows of a text count.  A text without letters, or a null, has no hits and
    gets the score of such texts; without a model every score is 0.
    """

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains, known = model.gains() if model else None, {}
        for texts in batches:
            if not model:
                yield pa.array(np.zeros(len(texts)))
                continue
            hits, sizes = np.zeros(len(texts)), np.zeros(len(texts))
            for i, text in enumerate(texts):
                windows = _windows(text.as_py())
                new = list({w for w in windows if w not in known})
                if new:
                    if len(known) > _KNOWN_WINDOWS:
                        known.clear()
                        new = list(set(windows))
                    known.update(zip(new, (gains(new) >= model.least_gain).tolist(), strict=True))
                hits[i], sizes[i] = sum([known[w] for w in windows]), len(windows)
            yield pa.array(1 / (1 + np.exp(-np.clip(_evidence(hits, sizes) @ model.weights, -30, 30))))

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return returning(scores(batches))

    return score


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5) -> ToxicityModel | None:
    """Train on at most ``SAMPLE_DOCUMENTS`` labelled documents that are not held out."""
    return train_toxicity(labelled_sample(documents, labels, "toxic", folds, SAMPLE_DOCUMENTS, SAMPLE_CHARS))
