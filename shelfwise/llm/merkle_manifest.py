"""A Merkle manifest of a table, kept as a persistent tree.

Every row is a leaf.  Leaves are ordered within their group and hashed upwards in
runs of eight, group by group, and the groups' roots give one root for the table.
A changed leaf makes a new version of the tree: it shares every node that the change
doesn't touch and copies only the ancestors of the leaf.

Trees are worked in aligned blocks of bounded size, tier above tier, so a group of any
size spreads over many tasks.  A version copies ancestors within its own block and goes
on through the upper blocks' nodes, which all versions below them share.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import dense_ids
from shelfwise.session import stored

RUN = 8
_BLOCK_LEVELS = 3
_BLOCK = RUN**_BLOCK_LEVELS

_PATH = "left array<string>, right array<string>"


def record_digest(*columns: str | Column) -> Column:
    """The hex sha256 of a row: each value's byte count, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str) -> Column:
    """The root that a leaf gives with its proof (left, right)."""
    return F.aggregate(F.arrays_zip("left", "right"), F.col(leaf), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes level by level, up to the one that stands for it in a tree of ``size`` nodes."""
    levels = [nodes]
    while size > 1 and len(levels) <= _BLOCK_LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a node's ancestors in their runs, up to the top of its block."""
    left, right = [], []
    for level in levels[:-1]:
        start = place - place % RUN
        left.append("".join(level[start:place]))
        right.append("".join(level[place + 1 : start + RUN]))
        place //= RUN
    return left, right


def _top(block: pa.Table) -> pa.Table:
    """The node that stands for a whole block one tier up."""
    block = block.sort_by("place")
    first = block.slice(0, 1).to_pylist()[0]
    top = _levels(block["node"].to_pylist(), first["size"])[-1][0]
    return pa.table(
        {"tree": [first["tree"]], "place": [first["place"] // _BLOCK], "size": [-(-first["size"] // _BLOCK)], "node": [top]}
    )


def _node_paths(block: pa.Table, upper: pa.Table) -> pa.Table:
    """The siblings on the way from each node of a block to its tree's root."""
    block = block.sort_by("place")
    levels = _levels(block["node"].to_pylist(), block["size"][0].as_py())
    above = upper.to_pylist()[0]
    paths = [_siblings(levels, place) for place in range(len(block))]
    return pa.table(
        {
            "tree": block["tree"],
            "place": block["place"],
            "root": pa.array([above["root"]] * len(block), pa.string()),
            "left": pa.array([left + above["left"] for left, _ in paths], pa.list_(pa.string())),
            "right": pa.array([right + above["right"] for _, right in paths], pa.list_(pa.string())),
        }
    )


def _by_block(nodes: DataFrame, place: Column):
    return nodes.groupBy("tree", place.alias("block"))


def _block_of(column: str) -> Column:
    return F.floor(F.col(column) / _BLOCK)


def _paths(nodes: DataFrame) -> DataFrame:
    """(tree, place, root, left, right) of every node in ``nodes`` (tree, place, size, node)."""
    if (nodes.agg(F.max("size")).first()[0] or 1) <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", F.col("node").alias("root"), none.alias("left"), none.alias("right"))
    upper = _paths(_tops(nodes))
    return stored(
        _by_block(nodes, _block_of("place"))
        .cogroup(_by_block(upper, F.col("place")))
        .applyInArrow(_node_paths, f"tree long, place long, root string, {_PATH}"),
        "tree-paths",
    )


def _tops(nodes: DataFrame) -> DataFrame:
    tops = _by_block(nodes.select("tree", "place", "size", "node"), _block_of("place"))
    return stored(tops.applyInArrow(_top, "tree long, place long, size long, node string"), "tree-blocks")


def _leaf_versions(block: pa.Table, upper: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and the nodes that a changed leaf copies."""
    block = block.sort_by("place")
    leaves, above = block["node"].to_pylist(), upper.to_pylist()[0]
    levels = _levels(leaves, block["size"][0].as_py())
    lefts, rights, versions = [], [], []
    for place, node in enumerate(block["changed"].to_pylist()):
        left, right = _siblings(levels, place)
        left, right = left + above["left"], right + above["right"]
        copies = None
        if node is not None:
            copies = [node]
            for before, after in zip(left, right, strict=True):
                copies.append(_digest(before + copies[-1] + after))
        lefts.append(left)
        rights.append(right)
        versions.append(copies)
    strings = pa.list_(pa.string())
    return pa.table(
        {
            "key": block["key"],
            "leaf": block["node"],
            "subroot": pa.array([above["subroot"]] * len(block), pa.string()),
            "root": pa.array([above["root"]] * len(block), pa.string()),
            "left": pa.array(lefts, strings),
            "right": pa.array(rights, strings),
            "version": pa.array(versions, strings),
        }
    )


def seal(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` (group, key, leaf, changed) and a version for every changed leaf.

    ``key`` is a long, ``leaf`` the digest of a row and ``changed`` the digest that the
    row has now, or null where nothing is to be compared.  Within a group, leaves ascend
    by key; groups ascend bytewise, null first.

    Returns one row per leaf: key, leaf, subroot (of its group), root, left and right
    (what stands beside its ancestors, from the bottom up: its proof) and version (the
    nodes that the changed leaf copies, from the new leaf to the new root; null if
    ``changed`` is).

    Null keys come first; rows with equal keys are ordered by their digests, so repeated
    rows give one root in any order.  A group of one leaf is its own subroot.  An empty
    table gives no rows.
    """
    rows = leaves.select("group", "key", "leaf", "changed")
    numbered = dense_ids(rows, "id", ["group", "key", "leaf", "changed"])
    # A tree's number is that of its first leaf, so trees are numbered in the order of their groups.
    trees = stored(numbered.groupBy("group").agg(F.min("id").alias("tree"), F.count("*").alias("size")), "trees")
    nodes = numbered.join(trees.withColumnRenamed("group", "tree_group"), F.col("group").eqNullSafe(F.col("tree_group"))).select(
        "tree", (F.col("id") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("node"), "key", "changed"
    )
    blocks = _paths(_tops(nodes))

    subroots = blocks.where("place = 0").select("tree", F.col("root").alias("node"))
    placed = stored(dense_ids(subroots, "id", ["tree"]).withColumn("size", F.lit(trees.count())), "subroots")
    crown = _paths(placed.select(F.lit(0).cast("long").alias("tree"), (F.col("id") - 1).alias("place"), "size", "node"))
    crown = placed.select("tree", "id", F.col("node").alias("subroot")).join(
        crown.select((F.col("place") + 1).alias("id"), F.col("root").alias("top"), F.col("left").alias("l"), F.col("right").alias("r")), "id"
    )
    upper = blocks.drop("root").join(crown, "tree").select(
        "tree", "place", "subroot", F.col("top").alias("root"), F.concat("left", "l").alias("left"), F.concat("right", "r").alias("right")
    )
    return (
        _by_block(nodes, _block_of("place"))
        .cogroup(_by_block(upper, F.col("place")))
        .applyInArrow(_leaf_versions, f"key long, leaf string, subroot string, root string, {_PATH}, version array<string>")
    )
