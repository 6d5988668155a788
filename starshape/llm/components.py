"""Connected components of a graph given as edges, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshape.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Each round first links every node's larger neighbours to its smallest
    neighbour, then does the same for the smaller ones. Components shrink to
    stars in a number of rounds that grows with the logarithm of their
    diameter. Every node's minimum is stored before it is joined, so a node
    with very many neighbours does not hold up one task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "edge-minima")
        larger = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .distinct(), "edges")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("m")), "edge-minima")
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
