"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b`` in any direction, repeats allowed.
    Rounds of two steps hang each node below the smallest one among its
    neighbours, first for larger and then for smaller neighbours, until every
    component is a star around its smallest node. Paths shorten by a constant
    factor, so the number of rounds grows with the logarithm of the longest.
    Each round's links are stored; the largest node's links are never in one
    task, as only minima are taken by node.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both).withColumn("low", F.least("a", "low")), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stage(large, "links")
        small = large.join(smallest(large), "a")
        edges = stage(small.select("a", F.col("low").alias("b")).unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
