"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.tables import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (columns ``a, b``); the component is its smallest id.

    Every node points at the smallest node known to be connected to it.  In each round a node's
    neighbours are pointed at its smallest one, first the larger neighbours, then the smaller
    ones, until nothing changes.  Rounds grow with the logarithm of the longest chain, and a node
    with many neighbours is only ever aggregated or joined, never gathered.
    """
    links = settle(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .filter("node <> to").distinct())
    before = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").filter("to > node or to = least")
                  .select(F.greatest("to", F.when(F.col("to") > F.col("node"), F.col("least")).otherwise(F.col("node"))).alias("node"),
                          "least").filter("node <> least").distinct())
        least = larger.groupBy("node").agg(F.min("least").alias("to"))
        smaller = (larger.join(least, "node").filter("least <> to")
                   .select(F.col("least").alias("node"), "to"))
        links = settle(smaller.union(least).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return links.select(F.col("node").alias("id"), F.col("to").alias("component")).union(roots)
