"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component_id) for every id that ``links`` (u, v) connects to another.

    component_id is the smallest id that can be reached.  Self-links, repeated
    links and their direction don't matter; ids must not be null.

    Rounds of two steps hook every node to the smallest node it knows until
    nothing changes (their number grows with the logarithm of the longest path).
    Each step is an aggregate and an equi-join over the links, so a node with very
    many links is split like any skewed join key.
    """
    edges = stored(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "links"
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        seen = state
        # Larger neighbours move to the smallest node around u.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hooked = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        hooked = hooked.distinct()
        # Smaller neighbours and u itself move to the smallest of them.
        joined = hooked.join(_lowest(hooked), "u")
        edges = stored(
            joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u != v").distinct(),
            "links",
        )
