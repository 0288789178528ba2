"""Packing tokenized documents into sequences of fixed length by bulk best-fit.

Documents are tokenized once, and cut only if they are longer than a sequence.
Their pieces and the gaps in open sequences are kept sorted by size.  In each
round the largest remaining pieces go to the smallest gaps that hold them;
pieces that want the same gaps are told apart by rank, the gaps shrink, and the
next round follows.
"""

from __future__ import annotations

import bisect
import itertools
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shelfwise.llm.memory import returning
from shelfwise.llm.words import run_hashes, slices
from shelfwise.session import stored

END_ID = 0
_GROUP_TEXTS = 256
_SLOT_BITS = 21
_REMEMBERED_IDS = 8_000_000
_WORD_END = "</w>"

_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _OTHER = range(6)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[:128] = _MARK
_KINDS[ord("'")] = _APOSTROPHE
_KINDS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER


def _splits(left: int, right: int) -> bool:
    """Whether the tokenizer always splits between two neighbouring bytes of these kinds."""
    if _SPACE in (left, right):
        return True
    if _OTHER in (left, right):
        return False
    # An apostrophe can belong to the letters after it, as in 's.
    return _DIGIT in (left, right) or (left == _LETTER) != (right == _LETTER) and (left, right) != (_APOSTROPHE, _LETTER)


_SPLITS = np.array([_splits(pair >> 3, pair & 7) for pair in range(64)])


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can be encoded one by one."""
    kinds = np.zeros(len(data) + 2, dtype=np.uint8)
    kinds[1:-1] = _KINDS[data]
    edges = np.flatnonzero(_SPLITS[kinds[:-1] << 3 | kinds[1:]])
    word = kinds[edges + 1] != _SPACE
    return edges[word], edges[1:][word[:-1]]


class _WordEncoder:
    """Encodes texts word by word and remembers the ids of recent words.

    Words are known by 64-bit hashes.  Each has one slot, which a later word may take over.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.ids = array("I")
        self.hashes = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self.first, self.size = np.zeros((2, 1 << _SLOT_BITS), dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> np.ndarray:
        """Append the ids of ``words`` to those remembered; return how many each has."""
        sizes = np.zeros(len(words), dtype=np.int64)
        simple = [at for at, word in enumerate(words) if word.isalpha()]
        ids = np.array(self._encode([" ".join([words[at] for at in simple])])[0], dtype=np.uint32)
        ends = np.flatnonzero(self.ends[ids])
        if len(ends) == len(simple):
            sizes[simple] = np.diff(ends, prepend=-1)
        else:
            simple, ids = [], ids[:0]
        # Letters and marks in one word can have several ends.
        rest = np.setdiff1d(np.arange(len(words)), simple).tolist()
        found = self._encode([words[at] for at in rest])
        sizes[rest] = [len(one) for one in found]
        owner = np.concatenate([np.repeat(simple, sizes[simple]), np.repeat(rest, sizes[rest])])
        ids = np.concatenate([ids, np.fromiter(itertools.chain.from_iterable(found), dtype=np.uint32)])
        self.ids.frombytes(ids[np.argsort(owner, kind="stable")].tobytes())
        return sizes

    def _slice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the words of one slice, their numbers of ids, and all ids."""
        if len(self.ids) > _REMEMBERED_IDS:
            self._forget()
        starts, ends = _words(data)
        hashes = run_hashes(data, starts, ends)
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        first, size = self.first[slots], self.size[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            known = len(self.ids)
            found, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            example = new[example]
            places = zip(starts[example].tolist(), ends[example].tolist(), strict=True)
            raw = data.tobytes()
            sizes = self._learn([raw[a:b].decode() for a, b in places])
            firsts = known + np.cumsum(sizes) - sizes
            first[new], size[new] = firsts[which], sizes[which]
            taken = slots[example]
            self.hashes[taken], self.first[taken], self.size[taken] = found, firsts, sizes
        before = np.cumsum(size) - size
        ids = np.frombuffer(self.ids, dtype=np.uint32) if len(self.ids) else np.zeros(0, dtype=np.uint32)
        return starts, size, ids[np.repeat(first - before, size) + np.arange(size.sum())]

    def _special(self, text: bytes) -> bytes:
        """Encode a text that may name special tokens, which only count as they are written."""
        words = [word.decode() for word in text.split()]
        parts = (self._encode(words[start : start + 20_000]) for start in range(0, len(words), 20_000))
        return b"".join(array("I", ids).tobytes() for part in parts for ids in part)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The 32-bit ids of each text."""
        raw = [text.encode() for text in texts]
        special = {at: self._special(text) for at, text in enumerate(raw) if b"<|" in text}
        plain = [b"" if at in special else text for at, text in enumerate(raw)]
        data = np.frombuffer(b"\n".join([*plain, b""]), dtype=np.uint8)
        starts, sizes, ids = [], [], []
        for a, b in slices(data):
            found = self._slice(data[a:b])
            starts.append(found[0] + a)
            sizes.append(found[1])
            ids.append(found[2].tobytes())
        ends = np.cumsum([len(text) + 1 for text in plain])
        until = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])[np.searchsorted(np.concatenate(starts), ends)] * 4
        joined = b"".join(ids)
        return [special.get(at, joined[a:b]) for at, (a, b) in enumerate(itertools.pairwise([0, *until.tolist()]))]


word_encoder = lru_cache(maxsize=1)(_WordEncoder)


def _pieces(documents: pa.RecordBatch, tokenizer_file: str, length: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each document, as doc_id, piece, start, length and ids."""
    encode, end = word_encoder(tokenizer_file), np.array([END_ID], dtype="<u4").tobytes()
    for first in range(0, len(documents), _GROUP_TEXTS):
        group = documents.slice(first, _GROUP_TEXTS)
        encoded = [ids + end for ids in encode([text or "" for text in group.column("text").to_pylist()])]
        sizes = np.array([len(ids) // 4 for ids in encoded])
        n = -(-sizes // length)
        owner = np.repeat(np.arange(len(sizes)), n)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        start = piece * length
        lengths = np.minimum(sizes[owner] - start, length)
        borders = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(borders), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))
        columns = [group.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(lengths), ids]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[size]`` pieces of each size into as few sequences as best-fit finds.

    Pieces of one size are interchangeable, and so are gaps of one size, so both
    are handled as runs: the state has at most one entry per size and run of
    sequences, whatever the number of documents.  Returns placements (size,
    first_rank, n, first_sequence, offset): the n pieces of that size from
    first_rank on go to consecutive sequences, at that offset.
    """
    placements, sequences = [], 0
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not runs[gap]:
                bisect.insort(gaps, gap)
            runs[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[size]:
            at, left = bisect.bisect_left(gaps, size), counts[size] - rank
            if at < len(gaps):
                gap = gaps[at]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    gaps.pop(at)
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // size))
                sequences += n
            used = min(n, left)
            leave(gap, first + used, n - used)
            leave(gap - size, first, used)
            placements.append((size, rank, used, first, capacity - gap))
            rank += used
    return placements


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in an order that their written ``row`` numbers fix.

    A length that very many pieces have is counted part by part, so its pieces
    never meet in one task.
    """
    keys = ["length", "part"]
    parts = pieces.withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(keys).agg(F.count("*").alias("n")).select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(keys).orderBy("row")) - 1
    return parts.withColumn("place", place).join(before, keys).withColumn("rank", F.col("before") + F.col("place"))


def pack(documents: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``length`` tokens.

    A document is its token ids, then id 0.  Only documents over ``length`` are
    cut.  Returns one row per piece: doc_id, piece (from 0), start (ids of its
    document before it), length, ids (its token ids), sequence_id and offset (its
    place there).  A sequence has no holes: its pieces' ids, joined by offset, are
    the sequence.

    A null or empty text is one piece holding the end id alone.  Repeated rows are
    packed one by one.  An empty table gives no rows.  ``tokenizer_file`` must be
    readable on every executor.

    Only the number of pieces of each length, at most ``length`` rows, reaches the
    driver, where the rounds run on runs of equal sizes.  Every piece then finds
    its place by its length and its rank.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return returning(piece for batch in batches for piece in _pieces(batch, tokenizer_file, length))

    columns = StructType([documents.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", ArrayType(IntegerType()))
    cut_up = documents.select("doc_id", "text").mapInArrow(cut, columns)
    pieces = stored(cut_up.withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    placements = np.array(sorted(best_fit(counts, length)), dtype=np.int64).reshape(-1, 5)
    starts = placements[:, 0] << 48 | placements[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = placements[np.searchsorted(starts, size.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + rank.to_numpy() - found[:, 1], "offset": found[:, 4]})

    placed = _ranked(pieces).withColumn("at", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset")
