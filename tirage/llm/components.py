"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirage.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns ``a`` and ``b``, longs).

    Returns ``node`` and ``root``, the smallest node reachable from it. Edges are
    rewired towards ever smaller neighbours (alternating large and small stars)
    until every node points at its root, which takes a number of rounds that
    grows with the logarithm of the component size. Minimums are pre-aggregated
    and joined back, so a node with very many neighbours is never one group.
    Self-loops, repeated edges and an empty table are fine; nodes without an
    edge to another node are not returned.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi <> lo").distinct())
    before = _digest(links)
    while True:
        links = materialize(_small_star(_large_star(links)))
        after = _digest(links)
        if after == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = after


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("hi", "lo").union(links.select("lo", "hi")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    return (links.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .where("hi <> lo").union(least.select("hi", F.col("least").alias("lo"))).distinct())


def _digest(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                     F.bit_xor(F.xxhash64("lo", "hi"))).first()
