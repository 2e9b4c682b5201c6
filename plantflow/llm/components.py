"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node next
    to it. Links never grow in number, and no step gathers a node's
    neighbours in one place. Nodes without links are not in the result.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` hold a > b."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("centre", "least"))
        moved = both.join(least, both["a"] == least["centre"])
        if larger:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return moved.filter("a <> b").distinct()

    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        edges = stage(star(star(edges, True), False), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
