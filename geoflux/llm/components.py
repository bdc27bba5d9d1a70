"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.llm import storage


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges(a, b)``, the smallest node it can reach: (node, component).

    Alternates large-star and small-star steps, which re-attach the neighbours of each node to
    the smallest one among them, until nothing moves. The number of steps grows with the
    logarithm of the graph's size; no node's neighbours are gathered, only their minimum is
    taken, so hubs are combined before the shuffle. Nodes are longs. Self-loops and repeated
    edges are allowed; an empty edge table gives an empty result.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a != b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    links = storage.cut(tidy(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    known = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while known[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        links = tidy(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = smallest(links)
        links = storage.cut(tidy(links.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                 .union(low.select("a", F.col("m").alias("b")))))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == known:
            break
        known = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
