"""Nearest neighbours by scanning dimensions adaptively.

Vectors are kept in lists around centres, and a query looks only into the lists whose
centres are near.  There, rotated vectors are read in blocks of columns: after each
block, a hypothesis test on the distance so far abandons every candidate that is
unlikely to be near enough.  What survives is measured exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

# The centres are fitted to about this many vectors, drawn over the whole table.
SAMPLE_ROWS = 32768
_ROWS_PER_CENTRE = 32
# Lists to look into are calibrated to hold this share of a sample's true neighbours.
RECALL = 0.97
# A candidate goes once its estimated distance is this many standard deviations too large.
_DOUBT = 2.1
_COLUMNS = 16
# Candidates and queries that meet in one call.
_SHELF_ROWS, _SHELF_QUERIES = 1024, 2048


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, up to rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def exact_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    difference = vectors - query
    return np.sqrt((difference * difference).sum(axis=1))


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads every distance evenly over the columns."""
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


@dataclass
class Lists:
    """Centres of lists, how many of them a query looks into, and the sample they were fitted to with its lists."""

    centres: np.ndarray
    probes: int
    sample: np.ndarray
    sampled: np.ndarray

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector; vectors of another length than the centres share list 0."""
        if vectors.shape[1] != self.centres.shape[1]:
            return np.zeros(len(vectors), dtype=np.int64)
        return _squares(vectors, self.centres).argmin(axis=1)

    def probed(self, vectors: np.ndarray, k: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The lists that each vector looks into, and a distance within which they hold ``k`` rows.

        That distance comes from sampled rows, so a neighbour that counts is never farther.
        """
        if vectors.shape[1] != self.centres.shape[1]:
            return [np.zeros(1, dtype=np.int64)] * len(vectors), np.full(len(vectors), np.inf)
        sizes = np.bincount(self.sampled, minlength=len(self.centres))
        looked, reach = [], np.full(len(vectors), np.inf)
        to_sample = _squares(vectors, self.sample)
        for i, order in enumerate(np.argsort(_squares(vectors, self.centres), axis=1, kind="stable")):
            enough = int(np.searchsorted(np.cumsum(sizes[order]), k)) + 1
            looked.append(order[: max(self.probes, enough)])
            inside = np.flatnonzero(np.isin(self.sampled, looked[-1]))
            if len(inside) >= k:
                nearest = inside[np.argpartition(to_sample[i, inside], k - 1)[:k]]
                reach[i] = exact_distances(self.sample[nearest], vectors[i]).max()
        return looked, reach


def fit_lists(sample: np.ndarray, n_lists: int, k: int, rounds: int = 8) -> Lists:
    """Centres by k-means, and the number of nearest lists that holds ``RECALL`` of true neighbours in the sample.

    A sample is sparser than the table, so its neighbours are farther apart and the
    number errs towards more lists.
    """
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), min(n_lists, len(sample)), replace=False)]
    for _ in range(rounds):
        home = _squares(sample, centres).argmin(axis=1)
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.stack([np.bincount(home, column, len(centres)) for column in sample.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    home = _squares(sample, centres).argmin(axis=1)
    tests = rng.choice(len(sample), min(512, len(sample)), replace=False)
    distances = _squares(sample[tests], sample)
    distances[np.arange(len(tests)), tests] = np.inf
    neighbours = np.argsort(distances, axis=1)[:, : min(k, len(sample) - 1)]
    order = np.argsort(_squares(sample[tests], centres), axis=1, kind="stable")
    needed = np.take_along_axis(np.argsort(order, axis=1), home[neighbours], axis=1)
    probes = int(np.quantile(needed, RECALL)) + 1 if needed.size else 1
    return Lists(centres, probes, sample, home)


def survivors(columns: np.ndarray, query: np.ndarray, reach: float) -> np.ndarray:
    """The rows of rotated ``columns`` that no test abandons on the way through the blocks of columns."""
    alive, dimensions = np.arange(len(columns)), len(query)
    so_far, limit = np.zeros(len(columns)), reach * reach * (1 + 1e-9)
    for first in range(0, dimensions, _COLUMNS):
        last = min(first + _COLUMNS, dimensions)
        difference = columns[alive, first:last] - query[first:last]
        so_far = so_far + (difference * difference).sum(axis=1)
        slack = (1 + _DOUBT / last**0.5) ** 2 if last < dimensions else 1
        near = so_far * (dimensions / last) <= limit * slack + 1e-12
        alive, so_far = alive[near], so_far[near]
    return alive


def _scan(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one shelf for each query, within the lists that the query looks into."""
    found = []
    if len(rows) and len(queries):
        rows = rows.sort_values(["list", "vec_id"])
        vectors, ids, lists = np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy(), rows["list"].to_numpy()
        turned = rotation(vectors.shape[1])
        columns = vectors @ turned
        for query, vector, reach, probed in zip(queries["query"], queries["vector"], queries["reach"], queries["lists"], strict=True):
            looked = np.flatnonzero(np.isin(lists, probed))
            left = looked[survivors(columns[looked], vector @ turned, reach)]
            distances = exact_distances(vectors[left], vector)
            best = np.lexsort((ids[left], distances))[:k]
            found.append(pd.DataFrame({"query": query, "vec_id": ids[left][best], "score": distances[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "vec_id": [], "score": []})


def _in_parts(batches: Iterator[pd.DataFrame], work: Callable[[np.ndarray], dict]) -> Iterator[pd.DataFrame]:
    """Add columns that ``work`` makes from a few hundred vectors of one length at a time."""
    for batch in batches:
        for _, same in batch.groupby(batch["vector"].map(len)):
            for first in range(0, len(same), 256):
                part = same.iloc[first : first + 256]
                yield part.assign(**work(np.stack(part["vector"].to_numpy())))


def _usable(vectors: DataFrame, k: int) -> DataFrame:
    """Rows that take part, as doubles with a 128-bit name for equal vectors and the place among them."""
    whole = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    # Adding zero makes -0.0 and 0.0 the same.
    double = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    return vectors.where(whole).select("vec_id", double.alias("vector")).withColumn(
        "query", F.concat_ws("-", F.xxhash64("vector"), F.xxhash64(F.lit(k), "vector"))
    )


def _first_copies(rows: DataFrame, n: int) -> DataFrame:
    copies = Window.partitionBy("query").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= n).drop("copy")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    Nearness is the Euclidean distance; a row is never its own neighbour.  Returns
    query_id, rank (from 1, ties to the smaller vec_id), vec_id and score (the distance).
    Queries with fewer candidates get all that were found.

    Vectors that are null, empty or zero, or hold a null or non-finite component, take no
    part, nor do rows with a null vec_id.  Vectors of different lengths aren't compared.
    Repeated rows count as one.  Empty tables give no rows.

    * Of equal vectors only the first ``k + 1`` can be among anyone's nearest, so only they
      are searched, and equal queries are searched once.
    * Large lists are split over several shelves and small ones share one, so every call
      compares a bounded number of rows.  ``k + 1`` rows per query leave it.
    """
    spark = vectors.sparkSession
    rows = stored(_first_copies(_usable(vectors.select("vec_id", "embedding").distinct(), k), k + 1).drop("query"), "vectors")
    asked = stored(_usable(queries.select("vec_id", "embedding").distinct(), k), "queries")
    n_rows = rows.count()
    if not n_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()["n"]
    share = min(1.0, SAMPLE_ROWS / n_rows)
    drawn = rows.where((F.size("vector") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1))
    sample = np.stack(drawn.select("vector").toPandas()["vector"].to_numpy())
    lists = fit_lists(sample, min(int(n_rows**0.5), SAMPLE_ROWS // _ROWS_PER_CENTRE), k)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _in_parts(batches, lambda part: {"list": lists.home(part)})

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One more than the k + 1 rows that are kept, in case rounding puts a row into a neighbouring list.
        return _in_parts(batches, lambda part: dict(zip(("lists", "reach"), lists.probed(part, k + 2), strict=True)))

    listed = stored(rows.mapInPandas(place, "vec_id long, vector array<double>, list long"), "lists")
    # One row per list reaches the driver.
    shelves, shelf, room = [], -1, 0
    for number, size in sorted(map(tuple, listed.groupBy("list").count().collect())):
        parts = -(-size // _SHELF_ROWS)
        if parts > 1 or size > room:
            shelf, room = shelf + 1, _SHELF_ROWS
        shelves.append((number, shelf, parts))
        shelf, room = shelf + parts - 1, room - size if parts == 1 else 0
    shelves = spark.createDataFrame(shelves, "list long, shelf long, parts long")
    shelved = listed.join(shelves, "list").withColumn("shelf", F.col("shelf") + F.pmod(F.xxhash64("vec_id"), "parts"))

    looking = stored(_first_copies(asked, 1).select("query", "vector").mapInPandas(look, "query string, vector array<double>, lists array<long>, reach double"), "looking")
    calls = (
        looking.select("query", F.explode("lists").alias("list"))
        .join(shelves, "list")
        .select("query", F.explode(F.sequence("shelf", F.col("shelf") + F.col("parts") - 1)).alias("shelf"))
        .distinct()
    )
    teams = calls.groupBy("shelf").agg(F.ceil(F.count("*") / _SHELF_QUERIES).alias("teams"))
    calls = calls.join(teams, "shelf").select("query", "shelf", F.pmod(F.xxhash64("query"), "teams").alias("team"))
    met = shelved.join(teams, "shelf").withColumn("team", F.explode(F.sequence(F.lit(0), F.col("teams") - 1)))
    key = ["shelf", F.col("team").cast("long").alias("team"), F.size("vector").alias("length")]
    found = (
        met.select("vec_id", "vector", "list", "shelf", "team")
        .groupBy(*key)
        .cogroup(calls.join(looking, "query").groupBy(*key))
        .applyInPandas(lambda candidates, present: _scan(candidates, present, k + 1), "query string, vec_id long, score double")
    )
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    others = best.join(asked.select("query", F.col("vec_id").alias("query_id")), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
