"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and links of a node to itself don't matter.  Returns ``node`` and
    ``root``.  Every round hangs each node's neighbours on the smallest one it
    knows, which halves distances, so rounds grow with the logarithm of the
    longest chain.  Minima are combined before they are shuffled, so one node may
    have any number of links.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    before = None
    while True:
        # Neighbours above a node move to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Then a node and its neighbours below it do the same.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
