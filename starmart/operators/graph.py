"""Connected components of large graphs with DataFrame operations.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
grouped minimum and a join on node id, so no node's neighbour list is ever
collected in one place, and the number of rounds grows with log^2 of the
component size rather than with its diameter.  Edge sets are checkpointed
between rounds to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    down = both.where(F.col("v") <= F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hub = low.select("u", F.col("m").alias("v"))
    out = spokes.unionByName(hub)
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has columns ``src`` and ``dst``
    (undirected, ids of the same comparable type).  Returns (id, component).
    """
    current = edges.select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()
    current = materialize(current, "components")
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
        ).distinct()
        nxt = materialize(nxt, "components")
        before = current.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        changed = nxt.exceptAll(before).limit(1).count() + before.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    star = _both_ways(current).groupBy("u").agg(F.min("v").alias("_m"))
    labelled = nodes.select("id").distinct().join(star, nodes["id"] == star["u"], "left")
    return labelled.select("id", F.least(F.col("id"), F.coalesce(F.col("_m"), F.col("id"))).alias("component"))
