"""Near-duplicate documents by circulant MinHash.

One permutation scrambles the hashed word shingles of a text.  A second one,
shifted by one place for each coordinate, gives all coordinates of the
signature: the smallest value that any shingle takes.  Bands of coordinates
find candidates, and full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.llm.components import connected_components
from shelfwise.llm.meetings import arrange_meetings, hold_meetings, keep_met, roots
from shelfwise.llm.memory import returning
from shelfwise.llm.words import mix, shingles, word_hashes
from shelfwise.session import stored

# 25 bands of 4 coordinates miss a pair of similarity 0.8 once in 500,000 times.
BANDS, BAND_ROWS = 25, 4
COORDINATES = BANDS * BAND_ROWS
_SIGMAS = 4.5
_FILTER_BITS = 23
_SLICE_TEXTS = 64


_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)[:, None]


def signature(items: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a set of 64-bit hashes."""
    scrambled = (mix(items) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(scrambled), 1024):
        # The second permutation of all 32-bit numbers, read one place further on in each row.
        value = scrambled[start : start + 1024] + _SHIFTS
        for factor, bits in ((0x85EBCA6B, 15), (0xC2B2AE35, 16)):
            value *= np.uint32(factor)
            value ^= value >> np.uint32(bits)
        np.minimum(lowest, value.min(axis=1), out=lowest)
    return lowest


def _band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _set_key(items: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(items).sum(keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def _sign(text: str | None, width: int) -> tuple[int, int, np.ndarray, bytes]:
    """Size, key, band keys and a short sketch of the signature of a text."""
    items = shingles(word_hashes(text), width)
    coordinates = signature(items)
    return len(items), _set_key(items), _band_keys(coordinates), coordinates.astype(np.uint8).tobytes()


def _rebuild(text: str | None, width: int) -> tuple[int, bytes]:
    """Key and whole shingle set of a text."""
    items = shingles(word_hashes(text), width)
    return _set_key(items), items.tobytes()


def per_text(documents: DataFrame, work: Callable[[str | None], tuple], schema: str) -> DataFrame:
    """Return doc_id and the fields of ``schema`` that ``work`` makes from each text.

    Texts are taken in small slices and each slice's answers leave at once, so a task
    never holds the answers of a whole batch.
    """
    fields = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(schema)])
    arrow = to_arrow_schema(fields)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _SLICE_TEXTS):
                part = batch.slice(first, _SLICE_TEXTS)
                answers = [work(text.as_py()) for text in part["text"]]
                columns = [part["doc_id"], *(pa.array(c, f.type) for c, f in zip(zip(*answers, strict=True), list(arrow)[1:], strict=True))]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return documents.select("doc_id", "text").mapInArrow(lambda batches: returning(answer(batches)), fields)


def _likely(meeting: pd.DataFrame, least: int) -> pd.DataFrame:
    """Join the rows of one bucket whose signatures agree in enough coordinates."""
    classes = meeting["class"].to_numpy()
    sketches = np.frombuffer(b"".join(meeting["sketch"]), dtype=np.uint8).reshape(-1, COORDINATES)
    if len(classes) <= 32:
        agree = np.count_nonzero(sketches[:, None] == sketches[None], axis=2)
    else:
        agree = np.zeros((len(classes), len(classes)), dtype=np.uint8)
        for column in sketches.T:
            agree += column[:, None] == column[None, :]
    linked = keep_met(agree >= least, meeting)
    return pd.DataFrame({"class": classes, "root": roots(linked, classes)})[linked.any(axis=1)]


def _exact(meeting: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Join the rows of one family whose whole sets are similar enough."""
    meeting = meeting.drop_duplicates("class")
    classes, sizes = meeting["class"].to_numpy(), meeting["items"].map(len).to_numpy() // 8
    items = np.frombuffer(b"".join(meeting["items"]), dtype=np.int64)
    _, column, uses = np.unique(items, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(classes)), sizes)
    shared = uses[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(classes), len(classes)), dtype=np.float32)
    step = 1024
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        part = slice(*np.searchsorted(column, [first, first + step]))
        holds = np.zeros((len(classes), step), dtype=np.float32)
        holds[row[part], column[part] - first] = 1
        both += holds @ holds.T
    # 100 * both >= percent * (all - both)
    both = both.astype(np.int64) * (100 + percent)
    linked = keep_met(both >= percent * (sizes[:, None] + sizes[None, :]), meeting)
    return pd.DataFrame({"class": classes, "root": roots(linked, classes)})[linked.any(axis=1)]


def _maybe_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among that of ``ids``, and few others; rows stay where they are.

    Every task gets a table of one bit per hash value, whose size is fixed.
    """
    word = F.shiftright(F.pmod(F.xxhash64(column), F.lit(1 << _FILTER_BITS)), 5)
    bit = F.expr(f"shiftleft(1L, int(pmod(xxhash64({column}), 32)))")
    words = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(F.broadcast(words), (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0), "left_semi")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose word shingles are similar.

    Two texts are linked if 100 * shared >= ``percent`` * all shingles of
    ``width`` words of both.  Returns one row per row: doc_id, n_shingles,
    component_id (smallest doc_id that links reach, its own included) and kept
    (doc_id = component_id).

    A text of fewer than ``width`` words is one shingle.  Texts without words, and
    nulls, have no shingles and link with nothing.  Rows with a null doc_id get a
    null component of their own unless their text has copies.  Repeated rows get
    equal answers.  An empty table gives no rows.

    * Equal shingle sets are collapsed first, however many copies there are.
    * Within each bucket, signatures join likely pairs into families; within each
      family, whole sets decide.  Both compare blocks of bounded size, and only
      one root per text leaves a comparison.
    * Whole sets are rebuilt from the texts of family members alone.
    """
    source = documents.select("doc_id", "text")
    signs = "n_shingles long, class long, bands array<long>, sketch binary"
    signed = stored(per_text(source, lambda text: _sign(text, width), signs), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"),
    )
    classes = stored(classes, "text-classes")

    expected = percent / 100
    least = int(COORDINATES * expected - _SIGMAS * (COORDINATES * expected * (1 - expected)) ** 0.5)
    likely = hold_meetings(
        arrange_meetings(classes.select("class", F.explode("bands").alias("bucket")), "bucket", "class"),
        classes.select("class", "sketch"),
        "class",
        lambda meeting: _likely(meeting, least),
        "class long, root long",
    )
    families = connected_components(likely.select(F.col("class").alias("u"), F.col("root").alias("v")))
    families = stored(families.select(F.col("id").alias("class"), F.col("component_id").alias("family")), "families")

    members = families.join(classes.select("class", "doc_id"), "class")
    # Filtering outside Python leaves one Python worker per core; a second one would keep its memory beside it.
    sets = per_text(_maybe_among(source, members, "doc_id"), lambda text: _rebuild(text, width), "class long, items binary")
    sets = sets.join(members.select("class", "doc_id"), ["class", "doc_id"]).drop("doc_id")
    sized = families.join(classes.select("class", "n_shingles"), "class")
    links = hold_meetings(
        arrange_meetings(sized, "family", "class", weight="n_shingles"),
        sets,
        "class",
        lambda meeting: _exact(meeting, percent),
        "class long, root long",
        weight="n_shingles",
    )
    linked = connected_components(links.select(F.col("class").alias("u"), F.col("root").alias("v")))
    placed = classes.select("class", "doc_id").join(linked.withColumnRenamed("id", "class"), "class", "left").select(
        "class", "doc_id", F.coalesce("component_id", "class").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = placed.join(smallest, "component").select("class", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")).join(answer, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
