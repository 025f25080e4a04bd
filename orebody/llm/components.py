"""Connected components of an undirected graph held as an edge table.

Alternates two contractions until nothing changes. In the first, every node points its larger
neighbours at its smallest one; in the second, every node points its smaller neighbours and
itself at the smallest of them. Each contraction is one map-side-combined minimum per node and
one join that leaves the edges of nodes with very many neighbours where they are. The number of
passes grows with the logarithm of the longest path. Every pass is written to the shared
checkpoint folder, so a lost executor costs a re-read and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.operators.joins import join_counted
from orebody.session import shared_work_dir, stage


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """One pass over edges (a > b): re-point neighbours at the smallest reachable one."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("edges"))
    least = stage(least.select("a", F.least("a", "low").alias("low"), "edges"), reliable=True)
    pointed = join_counted(both.where("b > a") if larger else both, least, "a", "edges")
    moved = pointed.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``root`` (smallest node of its component) for every node that has an edge.

    Edges may repeat, point either way or join a node to itself; edges with a null end are
    ignored. An empty edge table gives an empty result.
    """
    shared_work_dir(edges.sparkSession)
    a, b = F.col(f"`{left}`"), F.col(f"`{right}`")
    now = (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("kept"))
        .where("kept").select("a", "b").distinct().checkpoint()
    )
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash("a", "b").cast("long")).alias("h")).first()
        if mark == seen:
            break
        seen = mark
        now = _contract(_contract(now, larger=True), larger=False).checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
