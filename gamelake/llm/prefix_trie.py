"""Conversations as a prefix trie: which first turns they share, and what
storing or computing shared turns once would save."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.storage import staged
from gamelake.llm.tree_sums import subtree_sums


class Trie(NamedTuple):
    nodes: DataFrame  # conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    ends: DataFrame   # member, conv_id, depth: the node at which each conversation ends


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, depth (from 1), size of its text, and hashes of the
    turns up to it (a, b) and before it (a_before, b_before).

    The turns of all conversations lie in one order over many partitions, and
    counts and hashes carry over from one partition to the next, so a long
    conversation takes no task of its own.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text)
            .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", F.octet_length("text").cast("long").alias("size"), F.xxhash64("role", "text").alias("a"),
                    F.xxhash64(F.lit(1), "text", "role").alias("b"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    rows = staged(rows, "turns")
    parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select("conv_id", "part", F.coalesce(F.sum("n").over(parts), F.lit(0)).alias("before"))
    placed = rows.join(counted, ["conv_id", "part"]).withColumn("depth", F.col("before") + F.row_number().over(within))
    placed = placed.select("conv_id", "part", "at", "depth", "size", *(F.xxhash64("depth", h).alias(h) for h in "ab"))
    # The exclusive or of hashes that tell places apart stands for the whole prefix.
    carried = placed.groupBy("conv_id", "part").agg(*(F.bit_xor(h).alias(h) for h in "ab")).select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(h).over(parts), F.lit(0)).alias(f"{h}_carried") for h in "ab"))
    whole = placed.join(carried, ["conv_id", "part"]).select(
        "conv_id", "depth", "size", *(F.col(h).alias(f"{h}_own") for h in "ab"),
        *(F.col(f"{h}_carried").bitwiseXOR(F.bit_xor(h).over(within)).alias(h) for h in "ab"))
    return whole.select("conv_id", "depth", "size", "a", "b", *(F.col(h).bitwiseXOR(F.col(f"{h}_own")).alias(f"{h}_before") for h in "ab"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations, given as rows (conv_id, turn, role, text).

    A node stands for a different sequence of first turns (role and text) and
    is named by its depth and the smallest conv_id that begins with it; the
    root, of depth 0, stands for no turns.  ``n_leaves`` counts the childless
    nodes at or below a node, and ``saved_tokens`` sums, at or below it, the
    bytes of each node's last text for every conversation but one.

    Turns are taken by ``turn``, null first, then by role and text; a null
    role or text is empty; repeated rows are turns of their own.  Rows without
    a conv_id belong to no conversation.  ``conversations`` may list further
    conv_ids, which then have no turns.  Other columns are not looked at.
    """
    prefixes = staged(_prefixes(turns), "prefixes")
    found = staged(prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"),
        F.first("a_before").alias("a_before"), F.first("b_before").alias("b_before")), "nodes")
    lasts = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        lasts = lasts.join(listed, "conv_id", "full")
    lasts = staged(lasts.fillna(0), "ends")
    root = lasts.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("size"), F.lit(None).cast("long").alias("a_before"), F.lit(None).cast("long").alias("b_before"))
    nodes = found.select(root.columns).union(root)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_before"), F.col("b").alias("b_before"), F.col("conv_id").alias("parent_conv_id"))
    node = F.struct("conv_id", "depth")
    linked = staged(nodes.join(above, ["depth", "a_before", "b_before"], "left").withColumn("node", node).withColumn(
        "parent", F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))), "trie")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    tree = staged(linked.join(children, "node", "left").withColumn("n_children", F.coalesce("children", F.lit(0).cast("long"))), "trie")
    sums = subtree_sums(tree.select("node", "parent", F.col("n_children").alias("children"), F.when(F.col("n_children") == 0, 1).otherwise(0).alias("n_leaves"),
                                    ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = lasts.select(F.col("conv_id").alias("member"), "depth", "a", "b").join(nodes.select("depth", "a", "b", "conv_id"), ["depth", "a", "b"])
    return Trie(tree.join(sums, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
                ends.select("member", "conv_id", "depth"))
