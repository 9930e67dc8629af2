"""Connected components of an undirected graph given as an edge table.

The alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014): every round is two aggregations and two joins over
the edge table, and the number of rounds grows with the logarithm of the component size
rather than with its diameter, so a long chain of links does not mean many rounds. Each
round's edges are written to the shared folder, which cuts the lineage and lets a lost
executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stage


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    m = e.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    linked = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _symmetric(linked)


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = e.where(F.col("v") <= F.col("u"))
    m = down.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    j = down.join(m, "u")
    linked = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select("u", F.col("m").alias("v"))
    )
    return _symmetric(linked)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component``: each node labelled with the smallest node of its component.

    ``edges`` has columns ``u`` and ``v`` (same orderable type); ``nodes`` (column
    ``node``) adds isolated nodes. Stops when a round leaves the edge set unchanged.
    """
    e = stage(_symmetric(edges), "components")
    while True:
        nxt = stage(_small_star(_large_star(e)), "components")
        unchanged = nxt.join(e, ["u", "v"], "left_anti").isEmpty() and e.join(nxt, ["u", "v"], "left_anti").isEmpty()
        e = nxt
        if unchanged:
            break
    labels = e.groupBy(F.col("u").alias("node")).agg(F.least(F.first("u"), F.min("v")).alias("component"))
    if nodes is not None:
        lone = nodes.select("node").distinct().join(labels, "node", "left_anti").withColumn("component", F.col("node"))
        labels = labels.unionByName(lone)
    return labels
