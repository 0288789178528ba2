"""Finding benchmark passages in documents by the q-gram lemma.

Two strings within k edits share all but k*q of their q-grams, on diagonals that
drift by at most k.  Shared q-grams are counted in overlapping bands of
diagonals; only regions with enough of them are aligned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import mix

Q = 12
ERROR_RATE = 0.05
MIN_BYTES = 40
_BLOCK_BYTES = 4_000_000
_SLICE_BYTES = 1 << 18
_FILTER_BITS = 22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[*range(0x09, 0x0E)]] = 0x20


def _normal(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with A-Z in lower case and single spaces for white space, and where each came from."""
    data = _FOLD[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    space = data == 0x20
    kept = np.flatnonzero(~(space & np.concatenate([[True], space[:-1]]))) if len(data) else np.zeros(0, dtype=np.int64)
    return data[kept], kept


def _grams(data: np.ndarray) -> np.ndarray:
    """The hash of the Q bytes from each place on."""
    if len(data) < Q:
        return np.zeros(0, dtype=np.uint64)
    two = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return (four[:-8] << np.uint64(32) | four[4:-4]) * np.uint64(0x9E3779B97F4A7C15) ^ four[8:] * np.uint64(0xC2B2AE3D27D4EB4F)


class _Passages:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [item for item, _ in items]
        self.texts = [text for _, text in items]
        self.sizes = np.array([len(text) for text in self.texts])
        self.edits = (self.sizes * ERROR_RATE).astype(np.int64)
        self.least = self.sizes - Q + 1 - Q * self.edits
        grams = [_grams(np.frombuffer(text, dtype=np.uint8)) for text in self.texts]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.uses = np.unique(grams[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def _hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``data`` whose q-gram is in some item, and the q-gram's number."""
        places, numbers = [], []
        for start in range(0, max(0, len(data) - Q + 1), _SLICE_BYTES):
            grams = _grams(data[start : start + _SLICE_BYTES + Q - 1])
            at = np.flatnonzero(self.maybe[self._slot(grams)])
            number = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
            same = self.grams[number] == grams[at]
            places.append(at[same] + start)
            numbers.append(number[same])
        return (np.concatenate(places), np.concatenate(numbers)) if places else (np.zeros(0, int), np.zeros(0, int))

    def regions(self, data: np.ndarray) -> list[tuple[int, int]]:
        """(item, diagonal) where a band of diagonals shares enough q-grams with an item."""
        at, number = self._hits(data)
        if len(at) < self.least.min():
            return []
        uses = self.uses[number]
        entry = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(self.first[number], uses)
        owner, diagonal = self.owner[entry], np.repeat(at, uses) - self.place[entry] + self.sizes.max()
        width = self.edits[owner] + 1
        band = diagonal // width
        # Each band reaches over the next one's first half, so that a drift of k stays in one of them.
        key = np.concatenate([owner << 40 | band, owner << 40 | (band - 1)])
        found, counts = np.unique(key, return_counts=True)
        owner, band = found >> 40, found & ((1 << 40) - 1)
        enough = counts >= self.least[owner]
        return [(int(o), int(b * (self.edits[o] + 1) - self.sizes.max())) for o, b in zip(owner[enough], band[enough], strict=True)]


def banded_distance(passage: bytes, region: bytes, slack: int) -> tuple[int, int]:
    """The fewest edits from ``passage`` to a part of ``region`` that begins within ``slack``, and the part's end.

    Only alignments that stay within ``slack`` places of the start diagonals count.
    """
    width = 2 * slack + 1
    text = np.frombuffer(region.ljust(len(passage) + width, b"\0"), dtype=np.uint8)
    steps, cost = np.arange(width), np.zeros(width, dtype=np.int64)
    for i, byte in enumerate(passage):
        best = cost + (text[i : i + width] != byte)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
    end = int(cost.argmin())
    return int(cost[end]), min(len(passage) + end, len(region))


def _matches(text: str | None, passages: _Passages) -> list[tuple[int, int, int, int]]:
    """(item, start, end, edits) for every passage in one text, in code points."""
    data, origin = _normal(text)
    whole, best = data.tobytes(), {}
    for item, diagonal in passages.regions(data):
        passage, edits = passages.texts[item], int(passages.edits[item])
        start = max(0, diagonal - edits)
        region = whole[start : diagonal + len(passage) + 4 * edits + 4]
        exact = region.find(passage)
        distance, end = (0, exact + len(passage)) if exact >= 0 else banded_distance(passage, region, 2 * edits + 1)
        if distance <= edits:
            end += start
            # Overlapping bands find the same place twice.
            known = best.get((item, end // len(passage)), (distance + 1,))
            if distance < known[0]:
                best[item, end // len(passage)] = (distance, max(0, end - len(passage)), end)
    raw = (text or "").encode()
    chars = lambda place: len(raw[:place].decode(errors="ignore"))
    return [
        (passages.ids[item], chars(int(origin[start])), chars(int(origin[end - 1]) + 1), distance)
        for (item, _), (distance, start, end) in sorted(best.items())
    ]


def _blocks(benchmark: DataFrame) -> Iterator[_Passages]:
    """The benchmark in blocks of bounded size."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") > 0).toLocalIterator():
        passage = _normal(row["text"])[0].tobytes().strip()
        if len(passage) >= MIN_BYTES:
            items.append((row["item_id"], passage))
            size += len(passage)
        if size >= _BLOCK_BYTES:
            yield _Passages(items)
            items, size = [], 0
    if items:
        yield _Passages(items)


def _search(passages: _Passages) -> Callable[[str], Column]:
    @F.pandas_udf("array<struct<item_id: long, start: long, end: long, edits: long>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([_matches(text, passages) for text in texts], dtype=object)

    return search


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the items of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    An item counts as found where a stretch of the document is within 5 % of its
    length in edits; letter case (A-Z) and the kind and amount of white space don't
    matter.  Returns one row per document row, item and place: doc_id, item_id,
    start, end (code points in the text) and edits.

    Items under 40 bytes are no evidence of a leak and are skipped, as are null
    ones.  Null and empty documents match nothing.  Repeated rows are reported
    again.  Either table may be empty.

    Documents are read in place, without a shuffle, once for each 4 MB of
    benchmark text.
    """
    rows = documents.select("doc_id", "text")
    found = rows.limit(0).selectExpr("doc_id", "0L item_id", "0L start", "0L end", "0L edits")
    for passages in _blocks(benchmark):
        matches = rows.select("doc_id", F.explode(_search(passages)("text")).alias("match"))
        found = found.unionByName(matches.select("doc_id", "match.*"))
    return found
