"""Hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# White space that separates words: space and the control characters from tab to carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of bytes from ``starts`` to ``ends``; A-Z count as a-z."""
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _slice_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, last two bytes and starts of the words of one slice, which no word crosses."""
    space = np.ones(len(data) + 2, dtype=bool)
    np.logical_or(data == 0x20, data - np.uint8(0x09) < 5, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    before = np.where(ends - starts > 1, _BYTE_VALUES[data[ends - 2]], np.uint64(0))
    return run_hashes(data, starts, ends), mix(_BYTE_VALUES[data[ends - 1]] + before * np.uint64(3)), starts


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word of ``text`` in order; A-Z count as a-z."""
    return words_and_endings(text)[0]


def words_and_endings(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``text`` in order, a 64-bit hash of it and one of its last two bytes; A-Z count as a-z.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed
    and carriage return.  Null and empty texts have none.  Long texts are hashed
    slice by slice, so memory beyond the result stays small.
    """
    data = np.frombuffer((text or "").encode(errors="surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    parts = [_slice_hashes(data[a:b])[:2] for a, b in slices(data)]
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(both) for both in zip(*parts, strict=True))


def words_of_texts(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What ``words_and_endings`` finds in many texts, and how many words each text has.

    Consecutive texts are hashed together, about a megabyte at a time, because short texts
    take longer one by one.
    """
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode(errors="surrogatepass"))
        size += len(group[-1])
        if size >= _SLICE_BYTES:
            yield _joined_words(group)
            group, size = [], 0
    if group:
        yield _joined_words(group)


def _joined_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    parts = [(*found, starts + a) for a, b in slices(data) for *found, starts in [_slice_hashes(data[a:b])]]
    words, endings, starts = (np.concatenate(all_parts) for all_parts in zip(*parts, strict=True))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return words, endings, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut ``data`` at white space into slices of bounded size, unless one word is longer."""
    start = 0
    while start < len(data):
        end = start + len(_UP)
        while end < len(data):
            spaces = np.flatnonzero(_SPACE[data[start:end]])
            if len(spaces):
                end = start + int(spaces[-1]) + 1
                break
            end += _SLICE_BYTES  # one word that is longer than a slice
        yield start, min(end, len(data))
        start = end


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted, as 64-bit hashes.

    Fewer words than that count as one run; no words, as none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for offset in range(width):
        runs = mix(runs + words[offset : offset + len(runs)] + np.uint64(offset))
    return np.unique(runs)
