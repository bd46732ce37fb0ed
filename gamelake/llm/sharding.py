"""Shards of near-equal bytes for groups of documents that stay together.

Karmarkar-Karp differencing: every group starts as a partial partition with
one filled shard.  The two partial partitions of largest spread are combined
again and again, the fullest shards of one with the emptiest of the other.

Groups are spread over tasks, each of which differences its own share into a
single partial partition.  The driver then combines these, one short row per
``GROUPS_PER_TASK`` groups, and every task's shards get their final numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import numbered, packed, staged, unpacked

GROUPS_PER_TASK = 50_000


def difference(partitions: list[list[int]]) -> tuple[np.ndarray, list[int]]:
    """Combine partial partitions (each its sizes per shard) into one.

    Returns, for every input and each of its shards, the shard it becomes, and
    the final sizes.
    """
    n, k = len(partitions), len(partitions[0]) if partitions else 0
    sizes = [sorted(p, reverse=True) for p in partitions]
    order = [np.argsort([-x for x in p], kind="stable") for p in partitions]
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []  # (left, right, where the left's shards go, where the right's go)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = [x + y for x, y in zip(sizes[a], reversed(sizes[b]))]
        by_size = sorted(range(k), key=joined.__getitem__, reverse=True)
        place = [0] * k
        for new, old in enumerate(by_size):
            place[old] = new
        sizes.append([joined[i] for i in by_size])
        sizes[a] = sizes[b] = None
        merges.append((a, b, place))
        heapq.heappush(heap, (sizes[-1][-1] - sizes[-1][0], len(sizes) - 1))
    final: list = [None] * len(sizes)
    if final:
        final[-1] = list(range(k))
    for at in range(len(merges) - 1, -1, -1):
        a, b, place = merges[at]
        shard = final[n + at]
        final[a] = [shard[p] for p in place]
        final[b] = final[a][::-1]
        final[n + at] = None
    out = np.zeros((n, k), np.int64)
    for i in range(n):
        out[i, order[i]] = final[i]
    return out, sizes[-1] if sizes else []


def balance_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows of (group_id, size): indivisible groups, near-equal sums."""
    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows, ignore_index=True)
            for task, own in rows.groupby("task"):
                label, sizes = difference([[int(s)] + [0] * (shards - 1) for s in own["size"]])
                yield own.assign(label=label[:, 0], sizes=[sizes, *[None] * (len(own) - 1)])

    tasks = max(1, -(-groups.count() // GROUPS_PER_TASK))
    dealt = groups.withColumn("task", F.pmod(F.xxhash64("group_id"), F.lit(tasks)))
    labelled = staged(dealt.repartition(tasks, "task").mapInPandas(
        share, "group_id string, size long, task long, label long, sizes array<long>"), "balanced")
    parts = labelled.where("sizes is not null").select("task", "sizes").collect()  # one per task
    final, _ = difference([row.sizes for row in parts])
    names = [(row.task, label, int(final[i, label])) for i, row in enumerate(parts) for label in range(shards)]
    names = groups.sparkSession.createDataFrame(names, "task long, label long, shard int")
    return labelled.join(names, ["task", "label"]).select("group_id", "size", "shard")


def with_group(docs: DataFrame) -> DataFrame:
    """Add ``group_id``, equal for equal texts; null counts as the empty text."""
    return docs.withColumn("group_id", F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: doc_id, size (UTF-8 bytes of the text plus
    one), text_crc32, group_id, shard, and slot, its place there without gaps.

    Documents of equal text form a group and share a shard.  Shards have
    nearly equal sums of ``size``, as far as groups allow.  Repeated rows and
    null ids get a slot each; other columns are not looked at.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = staged(with_group(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "group_id"), "sizes")
    groups = staged(sized.groupBy("group_id").agg(F.sum("size").alias("size")), "groups")
    return numbered(sized.join(balance_groups(groups, shards).select("group_id", "shard"), "group_id"), "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents, all columns kept, to a folder ``shard=N`` per shard."""
    placed = assign_shards(docs, shards).select("group_id", "shard").distinct()
    rows = with_group(packed(docs.drop("shard"), "text")).join(placed, "group_id")
    (unpacked(rows, [c for c in docs.columns if c != "shard"] + ["shard"], shard=F.col("shard"))
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
