"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map every node of the links (a, b) to a root shared by its component: (node, root).

    Each round points every node at the neighbour (or itself) that comes first in an order
    drawn anew by hashing, then merges the nodes that point alike; a constant share of the
    nodes goes per round. The rounds are written to ``work``, and joins read written tables
    on both sides, so adaptive execution can split a hub's rows."""
    edges = work.save(links.select("a", "b").where("a != b").distinct())
    rounds = []
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = F.struct(F.xxhash64(F.lit(len(rounds)), "root").alias("rank"), "root")
        near = both.unionAll(both.select("a", F.col("a").alias("b"))).select(F.col("a").alias("node"), F.col("b").alias("root"))
        first = near.groupBy("node").agg(F.min(ranked)["root"].alias("root"))
        rounds.append(step := work.save(first))
        half = edges.join(step, edges.a == step.node).select(F.col("root").alias("a"), "b")
        edges = half.join(step, half.b == step.node).select("a", F.col("root").alias("b"))
        edges = work.save(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = work.save(rounds.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root")))
    return roots
