"""Periodic runs: stretches of a text that repeat the same words over and over.

Periods are dealt with octave by octave.  For periods from P to 2P, a text is cut into
tiles that step by P and reach over their neighbours, and every tile is solved on its
own: which periods does it repeat with, and how far on either side of its boundary?
Tiles are solved where the text is read, so no text moves.  Only the fragments that they
find do: they are brought together by text and period and stitched into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.words import mix

# A run repeats its period this often at least, and has this many words.
REPEATS, LEAST_WORDS = 4, 6
_CALL_WORDS = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return (text or "").encode(errors="surrogatepass").split()


def _smallest_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number below ``n``."""
    factors = np.arange(n)
    for prime in range(2, int(n**0.5) + 1):
        if factors[prime] == prime:
            multiples = factors[prime * prime :: prime]
            multiples[multiples == np.arange(prime * prime, n, prime)] = prime
    return factors


class Stretches:
    """Compares stretches of one word sequence by hashes of their running sums."""

    def __init__(self, values: np.ndarray):
        self.powers = np.full(len(values) + 1, _BASE, dtype=np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[:-1], out=self.sums[1:])

    def repeats(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``start`` on are the same ``period`` words later."""
        here = self.sums[start + length] - self.sums[start]
        there = self.sums[start + length + period] - self.sums[start + period]
        return here * self.powers[period] == there

    def reach(self, start: np.ndarray, period: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """For how many words, up to ``most``, the text from or before ``start`` repeats after ``period``."""
        low, high = np.zeros_like(start), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.repeats(start if forward else start - middle, middle, period)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _tile_fragments(text: Stretches, n: int, octave: int, first: int, last: int, factors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Solve tiles ``first`` to ``last`` of one octave: the period, start and end of what each repeats.

    Word i is in a fragment if it is the same word as the one a period later.
    """
    tiles = np.arange(first, last) * octave
    window = text.sums[tiles[0] : tiles[-1] + 3 * octave]
    ahead = (window[octave:] - window[:-octave])[: (last - first + 1) * octave].reshape(-1, octave)
    same = ahead[1:] == ahead[:-1, :1] * text.powers[octave : 2 * octave]
    at, offset = np.nonzero(same)
    start, period = tiles[at], octave + offset
    # A stretch that repeats within its own period has a smaller period, which another tile finds.
    own, left = np.ones(len(start), dtype=bool), period.copy()
    while (left > 1).any():
        factor = factors[left]
        shorter = period // factor
        own &= (left == 1) | ~text.repeats(start, period, shorter)
        left = np.where(left > 1, left // factor, 1)
    start, period = start[own], period[own]
    before = text.reach(start, period, np.minimum(octave, start), forward=False)
    end = start + octave
    after = text.reach(end, period, np.clip(n - end - period, 0, octave), forward=True)
    return period, start - before, end + after


def _joined(period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the overlapping fragments of each period."""
    order = np.lexsort((start, period))
    period, start, end = period[order], start[order], end[order]
    new = np.ones(len(period), dtype=bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return period[first], start[first], np.maximum.reduceat(end, first) if len(first) else end


def fragments(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays (text, period, start, end) of what repeats in ``texts`` (numbered words).

    Memory stays near that of the numbered words, however long a text is.
    """
    texts = sorted(enumerate(texts), key=lambda numbered: -len(numbered[1]))
    lengths = np.array([len(words) for _, words in texts])
    longest = int(lengths[0])
    bounds = np.cumsum(np.append(0, lengths + 1))
    # A word that occurs nowhere else ends each text, and more of them fill the last tile.
    n = int(bounds[-1])
    most = max(int(words.max(initial=0)) for _, words in texts) + 1
    values = np.arange(most, most + n + 3 * longest + 3, dtype=np.uint64)
    for begin, (_, words) in zip(bounds, texts, strict=False):
        values[begin : begin + len(words)] = words
    text = Stretches(mix(values + np.uint64(1)))
    factors = _smallest_factors(longest // REPEATS * 2 + 2)
    octave = 1
    while octave * REPEATS <= longest:
        # Longer texts come first, so those that are long enough for the octave are the first ones.
        tiles = -(-int(bounds[np.searchsorted(-lengths, -octave * REPEATS, side="right")]) // octave)
        step = max(1, _CALL_WORDS // octave)
        for first in range(0, tiles, step):
            last = min(first + step, tiles)
            period, start, end = _joined(*_tile_fragments(text, len(values), octave, first, last, factors))
            # What ends within these tiles is whole, and goes if it is too short.
            whole = (start > first * octave) & (end < last * octave)
            keep = ~whole | (end - start >= np.maximum(period * (REPEATS - 1), LEAST_WORDS - period))
            period, start, end = period[keep], start[keep], end[keep]
            at = np.searchsorted(bounds, start, side="right") - 1
            yield np.array([number for number, _ in texts])[at], period, start - bounds[at], end - bounds[at]
        octave *= 2


def _numbered(text: str | None, numbers: dict[bytes, int]) -> np.ndarray:
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in text_words(text)), dtype=np.uint64)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(rows: list[tuple], texts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        keys = pd.DataFrame(rows, columns=["key", "text_hash"]).astype({"key": "Int64"})
        for at, period, start, end in fragments(texts):
            yield keys.iloc[at].assign(period=period, start=start, end=end)

    for batch in batches:
        rows, texts, numbers, size = [], [], {}, 0
        for key, text_hash, text in batch.itertuples(index=False):
            words = _numbered(text, numbers)
            if len(words) < LEAST_WORDS:
                continue
            rows.append((None if pd.isna(key) else int(key), text_hash))
            texts.append(words)
            size += len(words)
            if size >= _CALL_WORDS:
                yield from found(rows, texts)
                rows, texts, numbers, size = [], [], {}, 0
        if texts:
            yield from found(rows, texts)


def _stitched(found: DataFrame) -> DataFrame:
    """Whole runs from fragments: those of one text and period that touch are one."""
    name = ["key", "text_hash", "period"]
    earlier = Window.partitionBy(*name).orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    stretches = found.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    runs = stretches.groupBy(*name, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return runs.select("key", "text_hash", "start", length.alias("length"), "period").where(
        F.col("length") >= F.greatest(F.lit(LEAST_WORDS), F.col("period") * REPEATS)
    )


def find_runs(documents: DataFrame) -> DataFrame:
    """Find every periodic run in the texts of ``documents`` (doc_id, text).

    A run is a stretch of at least ``LEAST_WORDS`` words whose smallest period fits in it
    ``REPEATS`` times, and that no neighbouring word extends.  Returns one row per row:
    doc_id, text and runs, an array of (start, length, period) in words from 0 on, by
    start and then period; empty where nothing repeats.

    Null and empty texts have no runs.  Repeated rows get equal answers, also if their
    doc_id is null.  Words are compared exactly, by case too.  An empty table gives no rows.
    """
    rows = documents.select("doc_id", "text")
    named = rows.select(F.col("doc_id").alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    found = named.mapInPandas(_solve, "key long, text_hash long, period long, start long, end long")
    runs = _stitched(found).groupBy("key", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    same = F.col("doc_id").eqNullSafe(F.col("key")) & (F.xxhash64("text") == F.col("text_hash"))
    none = F.array().cast(runs.schema["runs"].dataType)
    return rows.join(runs, same, "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))


def _collapse(text: str | None, runs: np.ndarray) -> str:
    words = text_words(text)
    if len(runs):
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for run in runs:
            dropped[run["start"] + run["period"]] += 1
            dropped[run["start"] + run["length"]] -= 1
        words = [word for word, drop in zip(words, np.cumsum(dropped), strict=False) if not drop]
    return b" ".join(words).decode(errors="surrogatepass")


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([_collapse(text, found) for text, found in zip(texts, runs, strict=True)], dtype=object)


def collapsed(text: str | Column, runs: str | Column) -> Column:
    """The text with each run cut to its first period, words joined by one space; empty for null."""
    return _collapsed(text, runs)
