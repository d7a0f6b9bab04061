"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.tables import written


def _smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node next to it.

    ``edges`` holds (a, b) with a > b.  With ``smaller_only`` the smaller
    neighbours move, else the larger ones; both keep components as they are.
    """
    if smaller_only:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if smaller_only:
        moved = moved.select(F.col("b").alias("x"), "least").unionByName(least.select(F.col("a").alias("x"), "least"))
    else:
        moved = moved.filter("b > a").select(F.col("b").alias("x"), "least")
    return moved.filter("x > least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: (node, component), where component is its smallest node.

    ``links`` holds pairs (a, b) of long ids in any order.  Neighbours are
    moved to the smallest node near them, larger and smaller ones in turn,
    until every node hangs on the smallest of its component; the number of
    rounds grows with the logarithm of the graph.  Null ends and loops are
    ignored.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
        .filter("real").drop("real").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = written(_smallest(_smallest(edges, False), True), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
