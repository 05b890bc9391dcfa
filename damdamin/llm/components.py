"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.llm.storage import stored


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Pairs (node, near): every node's neighbours with the least of them."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); a component is
    named by its least node.

    Each round links the larger neighbours of every node to its least
    neighbour, then the smaller ones (large-star, small-star).  The number of rounds
    grows with the logarithm of the longest path; no step gathers a node's
    neighbours in one place.  Each round's edges are written to files, so a lost
    executor costs one round at most."""
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = stored(edges.where(F.col("a") != F.col("b"))
                   .select(a.alias("node"), b.alias("near")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"),
                                              F.col("node").alias("near")))
        large = (_towards_least(both).where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        small = _towards_least(large)
        links = stored(
            small.where(F.col("near") != F.col("least"))
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(small.select("node", F.col("least").alias("near"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, near))")).first()
        if now == seen:
            break
        seen = now
    return links.select("node", F.col("near").alias("component")).unionByName(
        links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
