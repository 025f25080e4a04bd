"""Groups and influence in a graph whose nodes are tied by what they share.

The graph is a table of ``(node, tie)`` rows, such as companies and their directors. Nodes that share
a tie are neighbours; their pairs are never listed, every step goes from nodes to ties and back with two
aggregations. These combine within each task first, so a tie or node with very many rows is no burden
to one task. Results of the steps are checkpointed, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.session import stage

# Share of a node's influence that comes from its neighbours.
DAMPING = 0.85


def _ties(rows: DataFrame, node: str, tie: str) -> DataFrame:
    pairs = rows.select(F.col(node).alias("node"), F.col(tie).alias("tie")).where("node is not null and tie is not null")
    return stage(pairs.distinct(), reliable=True)


def connected_groups(rows: DataFrame, node: str, tie: str) -> DataFrame:
    """``node`` and ``group``: the smallest node that a chain of shared ties leads to.

    Every node points at a smaller one of its group. A round moves a node's pointer, and that of the node
    it points at, to the smallest pointer around it, then follows each pointer one step further, which
    halves long chains.
    """
    ties = _ties(rows, node, tie)
    now = stage(ties.groupBy("node").agg(F.first("node").alias("group")), reliable=True)
    while True:
        around = ties.join(now, "node").groupBy("tie").agg(F.min("group").alias("least"))
        near = now.join(ties.join(around, "tie").groupBy("node").agg(F.min("least").alias("near")), "node")
        # The same smallest pointer for the node itself and for the one it points at.
        hints = near.select("node", "near").unionByName(near.select(F.col("group").alias("node"), "near"))
        hooked = hints.groupBy("node").agg(F.min("near").alias("to"))
        further = hooked.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moved = hooked.join(further, "to").select("node", F.least("to", "next").alias("moved"))
        both = stage(now.join(moved, "node"), reliable=True)
        if both.where(F.col("moved") != F.col("group")).isEmpty():
            return now.select(F.col("node").alias(node), "group")
        now = both.select("node", F.col("moved").alias("group"))


def damped_influence(rows: DataFrame, node: str, tie: str, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """``node`` and ``influence``: the share of a walk's time spent at each node; all add up to 1.

    The walk goes from a node to one of its ties and on to one of that tie's nodes, each with equal
    chance, and starts anew at any node with a chance of ``1 - damping``. The linear equations behind it
    are symmetric with known bounds, so Chebyshev's iteration needs about a dozen rounds where following
    the walk would need fifty. It ends when no influence changes by more than ``tolerance`` of itself.
    """
    ties = _ties(rows, node, tie)
    degrees = ties.groupBy("node").agg(F.count(F.lit(1)).alias("ties"))
    ties = stage(ties.join(ties.groupBy("tie").agg(F.count(F.lit(1)).alias("nodes")), "tie"), reliable=True)
    now = stage(degrees.select("node", "ties", F.lit(0.0).alias("x"), F.lit(0.0).alias("way")), reliable=True)
    total = now.count()
    # Solved for the influence per tie (x). The equations' eigenvalues lie between 1 - damping and 1.
    middle, half = 1 - damping / 2, damping / 2
    length, kept = 1 / middle, 0.0
    for turn in count() if total else ():
        if turn:
            kept = (half * length) ** 2 / (2 if turn == 1 else 4)
            length = 1 / (middle - kept / length)
        means = ties.join(now.select("node", "x"), "node").groupBy("tie").agg((F.sum("x") / F.first("nodes")).alias("mean"))
        flow = ties.join(means, "tie").groupBy("node").agg(F.sum("mean").alias("flow"))
        missing = (F.lit((1 - damping) / total) + F.lit(damping) * F.col("flow")) / F.col("ties") - F.col("x")
        now = stage(
            now.join(flow, "node").withColumn("way", missing + F.lit(kept) * F.col("way"))
            .select("node", "ties", (F.col("x") + F.lit(length) * F.col("way")).alias("x"), "way"),
            reliable=True,
        )
        if now.agg(F.max(F.abs(F.lit(length) * F.col("way") / F.col("x")))).first()[0] <= tolerance:
            break
    return now.select(F.col("node").alias(node), (F.col("x") * F.col("ties")).alias("influence"))
