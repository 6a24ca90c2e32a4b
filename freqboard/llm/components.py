"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqboard.llm.tables import stored


def _with_least(pairs: DataFrame, purpose: str) -> DataFrame:
    """Rows ``u, v`` with ``least``, the smallest of u and all its v."""
    least = stored(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), purpose)
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then so are its smaller neighbours. Each step
    keeps the components as they are, and the number of rounds grows with the
    logarithm of the longest chain. A hub with many neighbours is only ever
    counted or joined, never gathered. Links with a null end or equal ends are
    ignored; without links the result is empty.
    """
    pairs = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            ).groupBy("node").agg(F.min("component").alias("component"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both, "star").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = stored(large.where("u != v").distinct(), "links")
        small = _with_least(large, "star")
        pairs = stored(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
            .where("u != v").distinct(), "links",
        )
