"""Sums over all subtrees of a tree or forest by parallel contraction.

Walking a tree level by level takes as many steps as it is deep.  Here every
round rakes all leaves into their parents and compresses every chain of nodes
with a single child into its lower end, by joins that double the distance a
node looks ahead.  So the rounds grow with the logarithm of the tree's size.
A compressed node's sum is that of the lower end plus what the chain between
adds; once the tree is gone, these are filled in from the last round back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import staged


def _whole_chains(chain: DataFrame, values: list[str]) -> DataFrame:
    """Let ``next`` of each chain node be the chain's lower end, and the values what lies between."""
    while True:
        further = chain.select(F.col("node").alias("next"), F.col("next").alias("further"), *(F.col(v).alias(f"more_{v}") for v in values))
        found = chain.join(further, "next", "left")
        chain = staged(found.select("node", "parent", F.coalesce("further", "next").alias("next"),
                                    *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values),
                                    *(f"up_{v}" for v in values), F.col("further").isNotNull().alias("moved")), "chains")
        if chain.where("moved").isEmpty():
            return chain


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, values): each value summed over the node and all below it.

    ``nodes`` has node, parent (null for roots), children (their number) and
    the values (whole numbers, not null).  Each node is listed once.
    """
    # What a node hands to its parent is its sum and up_*, the shares of compressed nodes above it.
    alive = staged(nodes.select("node", "parent", F.col("children").cast("long").alias("children"),
                                *(F.col(v).cast("long").alias(v) for v in values), *(F.lit(0).cast("long").alias(f"up_{v}") for v in values)), "tree")
    sums, chains = [], []
    while True:
        leaves, rest = alive.where("children = 0"), alive.where("children > 0")
        sums.append(leaves.select("node", *values))
        if rest.isEmpty():
            break
        gains = leaves.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("raked"), *(F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"gain_{v}") for v in values))
        below = rest.select(F.col("parent").alias("node"), F.col("node").alias("next"), *(F.col(f"up_{v}").alias(f"next_{v}") for v in values))
        single = rest.where("children = 1 and parent is not null").join(below, "node")
        chain = _whole_chains(single.select("node", "parent", "next", *((F.col(v) + F.col(f"next_{v}")).alias(v) for v in values),
                                            *(f"up_{v}" for v in values)), values)
        chains.append(chain)
        tops = chain.join(chain.select(F.col("node").alias("parent")), "parent", "left_anti")
        tops = tops.select(F.col("next").alias("node"), F.col("parent").alias("above"), *((F.col(v) + F.col(f"up_{v}")).alias(f"above_{v}") for v in values))
        kept = rest.join(chain.select("node"), "node", "left_anti").join(gains, "node", "left").join(tops, "node", "left")
        alive = staged(kept.select("node", F.coalesce("above", "parent").alias("parent"), (F.col("children") - F.coalesce("raked", F.lit(0))).alias("children"),
                                   *((F.col(v) + F.coalesce(f"gain_{v}", F.lit(0))).alias(v) for v in values),
                                   *(F.coalesce(f"above_{v}", f"up_{v}").alias(f"up_{v}") for v in values)), "tree")
    known = sums[0]
    for part in sums[1:]:
        known = known.union(part)
    for chain in reversed(chains):
        ends = known.select(F.col("node").alias("next"), *(F.col(v).alias(f"end_{v}") for v in values))
        found = chain.join(ends, "next").select("node", *((F.col(v) + F.col(f"end_{v}")).alias(v) for v in values))
        known = known.union(staged(found, "sums"))
    return known
