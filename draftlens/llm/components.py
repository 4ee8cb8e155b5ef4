"""Connected components of a graph given as links, by alternating star contractions.

Each round hangs every node's greater neighbours, then its smaller ones, on the smallest node it
sees. The number of rounds grows with the logarithm of the longest path. Groups are only ever
reduced to their minimum, so a node with very many links is summed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` that pass ``keep`` to the least of ``u`` and them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u").filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (u, v) of one orderable type -> (node, component), the component's least node.

    Links may repeat, run either way or join a node to itself; links with a null end are ignored.
    Every node that has a link gets a row. An empty table gives an empty one.
    """
    links = links.select("u", "v").dropna().checkpoint()  # read twice, however much work it was
    loops = links.filter("u = v").select("u", "v")
    edges = links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = edges.checkpoint()
    before = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both, F.col("v") > F.col("u")).filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .filter("u <> v").distinct()
        )
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = loops.union(edges.select("v", "v")).distinct().select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.union(alone.join(roots, "node", "left_anti"))
