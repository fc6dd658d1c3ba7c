"""Connected components of links that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to one row a node: node, component (its smallest member).

    Every round links the neighbours of each node to the smallest of them,
    first the larger neighbours, then the smaller ones, until all nodes hang
    directly on their component's smallest node. That takes a number of rounds
    that grows with the logarithm of the longest chain. Each round is written
    out, so a lost executor costs one round at most. A node with very many
    neighbours is only ever a group of an aggregation and of a join with one
    row on the other side.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, sign = materialize(ordered, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("m").alias("b")).union(
            joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            break
        sign = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
