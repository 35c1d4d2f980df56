"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import stored


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """For every node, link its neighbours in ``pairs`` (``u``, ``v``) and itself to the smallest
    of them. The smallest is an aggregate joined back, so a node with very many neighbours is
    reduced before the shuffle and split in the join."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node with an edge.

    ``edges`` has columns ``u`` and ``v``. Alternates two steps until nothing changes: link each
    node's larger neighbours to its smallest neighbour, then do the same for smaller ones. The
    number of rounds grows with the logarithm of the nodes.
    """
    edges = stored(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u <> v").distinct(), "links")
        small = _towards_smallest(large)
        linked = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))
        )
        edges = stored(linked.where("u <> v").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
