"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected on random directions, shifted and quantised;
several quantised projections together name a bucket, in each of several
tables.  Vectors that share a bucket are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.meetings import arrange_meetings, hold_meetings, keep_met, roots
from shelfwise.session import stored

# For a pair at cosine 0.93 (distance 0.37) these find 99.8 % of pairs, and more above it.
TABLES, PROJECTIONS, WIDTH = 64, 16, 2.2


def bucket_keys(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """The bucket of each unit vector (a row) in each table, as 64-bit numbers."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    shifts = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((vectors @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(vectors), TABLES, PROJECTIONS)
    odd = rng.integers(1, 2**62, PROJECTIONS, dtype=np.int64) * 2 + 1
    return (cells * odd).sum(axis=2) ^ (cells[:, :, ::-1] * odd).sum(axis=2) >> 17


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(part["embedding"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield part.assign(embedding=list(vectors), keys=list(bucket_keys(vectors)))


def _compare(meeting: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count each vector's links in one meeting and find the smallest class they reach."""
    vectors = np.stack(meeting["embedding"].to_numpy())
    linked = keep_met(vectors @ vectors.T >= threshold, meeting)
    # A pair counts in the first table that holds it, so that no link counts twice.
    keys, first = np.stack(meeting["keys"].to_numpy()), linked.copy()
    for table in range(meeting["position"].iloc[0] if linked.any() else 0):
        first &= keys[:, table][:, None] != keys[:, table][None, :]
    counts = first.astype(np.float64) @ meeting["copies"].to_numpy(np.float64)
    classes = meeting["class"].to_numpy()
    found = pd.DataFrame({"class": classes, "n_links": counts.astype(np.int64), "root": roots(linked, classes)})
    return found[linked.any(axis=1)]


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Takes (vec_id, embedding, label) and returns one row per row: vec_id, n_links
    (other rows linked directly), component_id (smallest vec_id that links reach,
    its own included) and kept (vec_id = component_id).

    Vectors that are null, empty or zero, hold a null or non-finite component, or
    have a null label or vec_id link with nothing; nor do vectors of different
    lengths.  An empty table gives no rows.

    Equal vectors are collapsed first.  A large bucket is compared block by block,
    so no task holds all of it.  Only counts and one root per vector
    leave a comparison, never all pairs.
    """
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    # Adding zero makes -0.0 and 0.0 the same.
    vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    source = embeddings.select("vec_id", "label", vector.alias("embedding")).select(
        "vec_id", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("class"), F.hash("label").alias("label")
    )
    classes = (
        source.where(F.col("class").isNotNull())
        .groupBy("class", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    schema = "class long, label int, embedding array<double>, vec_id long, copies long, keys array<long>"
    hashed = stored(classes.mapInPandas(_with_keys, schema), "vector-keys")

    spread = hashed.select("class", "label", F.size("embedding").alias("length"), F.posexplode("keys").alias("position", "key"))
    spread = spread.select("class", "position", F.xxhash64("label", "length", "position", "key").alias("bucket"))
    links = hold_meetings(
        arrange_meetings(spread, "bucket", "class"),
        hashed.select("class", "embedding", "copies", "keys"),
        "class",
        lambda meeting: _compare(meeting, threshold),
        "class long, n_links long, root long",
    )
    links = stored(links.groupBy("class", "root").agg(F.sum("n_links").alias("n_links")), "vector-links")
    reached = connected_components(links.select(F.col("class").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    placed = (
        hashed.select("class", "vec_id", "copies")
        .join(counts, "class", "left")
        .join(reached.withColumnRenamed("id", "class"), "class", "left")
        .withColumn("component", F.coalesce("component_id", "class"))
    )
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    summary = placed.drop("component_id", "vec_id").join(smallest, "component").select(
        "class", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return source.select("vec_id", "class").join(summary, "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
