"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to its smallest one."""
    ways = edges.union(edges.select("b", "a")) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ways = ways.toDF("node", "next")
    least = ways.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    joined = ways.join(least, "node")
    if large:
        linked = joined.where(F.col("next") > F.col("node")).select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("next").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is
    named after its smallest node.

    Alternates large and small stars until nothing changes.  Each step is a
    minimum per node, which tasks pre-aggregate, and a join that Spark splits
    for nodes with many neighbours.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = staged(now, "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        now, before = _star(_star(now, large=True), large=False), state
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(now.select("b", "b").distinct())
