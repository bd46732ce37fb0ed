"""Near-copies of documents by Order MinHash and banded alignment.

A text is its runs of five words, each told apart by how often it occurred
before.  A sketch takes the few runs that one hash function puts lowest and
keeps them in text order, so texts share it when they have the same runs in
the same order.  Texts with a common sketch are candidates.

In every group of candidates all are first compared with two leaders.  Texts
that share two or three sketches in a row form finer groups with leaders of
their own.  This links most near-copies.  Where a group still spans several
classes, each text is then compared with all those of other classes, in blocks
of bounded size, so a text that is close to any other of its group is linked.
A comparison aligns the words of both texts: only words at most a band apart can
be part of an alignment that is good enough.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.graph import components
from gamelake.llm.shingles import BASE, SIZE, label_occurrences, mix, shingle_hashes, word_hashes
from gamelake.llm.storage import packed, staged, unpacked
from gamelake.llm.tokens import text_column, text_slices
from gamelake.llm.words import find_words

SKETCHES = 12
RUNS = 3           # runs of words in a sketch
SIMILARITY = 0.8   # common words in order, to all different words of both texts
SHARED = 0.5       # and common runs of words, to all different runs, at least
SLICE = 1 << 20
BLOCK = 500             # texts of a group compared with as many others at once
BLOCK_RUNS = 1 << 19    # runs of words in these, about


def sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of sketches per text; texts without words get zeros."""
    filled = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, SKETCHES), np.uint64)
    if not len(filled):
        return out
    starts, sizes = offsets[filled], np.diff(offsets)[filled]
    for i in range(SKETCHES):
        value = mix(hashes + np.uint64((i + 1) * BASE % (1 << 64)))
        places = np.zeros((RUNS, len(filled)), np.int64)
        for run in range(RUNS):
            least = np.minimum.reduceat(value, starts)
            at = np.flatnonzero(value == np.repeat(least, sizes))
            # A text with fewer runs than a sketch has repeats its last one.
            at = at[np.searchsorted(at, starts)]
            places[run] = np.where(sizes > run, at, places[run - 1])
            value[places[run]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        key = np.full(len(filled), i + 1, np.uint64)
        for place in np.sort(places, axis=0):
            key = mix(key * np.uint64(BASE) + hashes[place])
        out[filled, i] = key
    return out


class Texts(NamedTuple):
    """Hashes of the words of some texts and of their runs of five words."""

    words: np.ndarray
    word_offsets: np.ndarray
    runs: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Texts:
        found = find_words(texts)
        runs, offsets = shingle_hashes(found)
        return cls(word_hashes(found), found.docs, label_occurrences(runs, offsets), offsets)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        return self.words[self.word_offsets[i]:self.word_offsets[i + 1]], self.runs[self.offsets[i]:self.offsets[i + 1]]


def _least(total: np.ndarray | int, share: float) -> np.ndarray | float:
    """How much two texts of a total size must have in common to reach a share of all that differs or is common."""
    return share * total / (1 + share) - 1e-6


def common_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of words at most ``band`` places apart.

    A row of the alignment table is one long integer, with a bit for each
    place of ``a`` where the row doesn't rise, and holds only places within the band.
    """
    common, low, high, row = 0, 0, 0, 0
    step = max(64, band)
    for first in range(0, len(b), step):
        start, end = max(0, first - band), min(len(a), first + step + band)
        if start >= end:
            break
        left = start - low
        common += left - (row & (1 << left) - 1).bit_count()
        row = row >> left | (1 << end - start) - (1 << high - start)
        low, high, places = start, end, {}
        for i, word in enumerate(a[start:end].tolist()):
            places[word] = places.get(word, 0) | 1 << i
        for word in b[first:first + step].tolist():
            if word in places:
                met = row & places[word]
                row = (row + met | row - met) & (1 << end - start) - 1
    return common + high - low - row.bit_count()


def similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], similarity: float = SIMILARITY) -> bool:
    """Whether two texts, given by their words and runs, align well enough.

    Near-copies also share at least half of their runs, which rules out texts
    that only use the same words or hold one passage in common.  The words that
    common runs in the same order cover are common, which settles most pairs.
    The table decides on the rest.
    """
    (words_a, runs_a), (words_b, runs_b) = a, b
    total = len(words_a) + len(words_b)
    need = _least(total, similarity)
    if not total or min(len(words_a), len(words_b)) < need:
        return False
    order = np.argsort(runs_b)
    match = order[np.minimum(np.searchsorted(runs_b, runs_a, sorter=order), len(runs_b) - 1)]
    place = np.flatnonzero(runs_b[match] == runs_a)
    if len(place) < _least(len(runs_a) + len(runs_b), SHARED):
        return False
    match = match[place]
    if len(place) and min(len(words_a), len(words_b)) >= SIZE and (np.diff(match) > 0).all():
        new = np.minimum(np.diff(place), np.diff(match))
        if SIZE + np.minimum(new, SIZE).sum() >= need:
            return True
    return common_words(words_a, words_b, int(total - 2 * need)) >= need


def _sketched(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_hash, content (equal for texts of the same words; null without any), sketches."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(text_column(batch), SLICE):
                hashes, offsets = shingle_hashes(find_words(texts))
                hashes = label_occurrences(hashes, offsets)
                place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + place * np.uint64(odd)), dtype=np.uint64))[offsets] for odd in (BASE, BASE + 2)]
                both = [np.diff(s) for s in sums]
                content = [struct.pack(">QQ", x, y) if n else None for x, y, n in zip(*both, np.diff(offsets))]
                keys = sketches(hashes, offsets).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, len(texts)), "text_hash": batch.column(2).slice(row, len(texts)),
                    "content": pa.array(content, pa.binary()), "runs": pa.array(np.diff(offsets)),
                    "sketches": pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, SKETCHES, dtype=np.int32)), pa.array(keys.ravel()))})

    return _keyed(docs).mapInArrow(sketch, "doc_id long, text_hash long, content binary, runs long, sketches array<long>")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of contents whose texts are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = text_column(batch, "text_a"), text_column(batch, "text_b")
            for row, own in text_slices(left, SLICE):
                x, y = Texts.of(own), Texts.of(right.slice(row, len(own)))
                linked = [similar(x[i], y[i], similarity) for i in range(len(own))]
                yield batch.select(["a", "b"]).slice(row, len(own)).filter(pa.array(linked, pa.bool_()))

    both = (pairs.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a binary, b binary")


def _parities(hashes: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """A row per text: 1 where an odd number of its hashes has a remainder, else -1.
    Rows of two texts differ in no more places than the texts have different hashes."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(owner * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=(len(offsets) - 1) * bits)
    return np.where(counts % 2, 1, -1).astype(np.float32).reshape(-1, bits)


def _joins(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Pairs (a, b) of classes that a link between texts of two blocks joins.

    Texts outside the group's main class (``other``) are compared with all.
    Pairs that share a smaller group too are left to that one.
    """
    parts = [Texts.of(texts) for _, texts in text_slices(pa.array(rows["text"], pa.string()), SLICE)]
    words, runs = (np.concatenate(x) for x in zip(*((p.words, p.runs) for p in parts)))
    sizes, run_sizes = (np.concatenate(x) for x in zip(*((np.diff(p.word_offsets), np.diff(p.offsets)) for p in parts)))
    texts = Texts(words, np.append(0, np.cumsum(sizes)), runs, np.append(0, np.cumsum(run_sizes)))
    other, left = rows["other"].to_numpy(), rows["left"].to_numpy()
    right = np.flatnonzero(~left)
    left = np.flatnonzero(left if left.any() else other)  # a group of one block is sent once
    label, names = pd.factorize(rows["component"])
    rank = pd.factorize(rows["content"], sort=True)[0]
    total = sizes[left][:, None] + sizes[right]
    need = _least(total, similarity)
    # Texts with too many different words, wherever these stand, are not compared further.
    parities = _parities(label_occurrences(texts.words, texts.word_offsets), texts.word_offsets, 1 << min(15, max(8, int(sizes.max()).bit_length() + 1)))
    apart = (parities.shape[1] - parities[left] @ parities[right].T) / 2
    near = (apart <= total - 2 * need) & (np.minimum(sizes[left][:, None], sizes[right]) >= need)
    near &= (label[left][:, None] != label[right]) & (~other[right] | (rank[left][:, None] < rank[right]))
    x, y = np.nonzero(near)
    order = np.argsort(apart[x, y], kind="stable")
    groups, bucket = [set(g) for g in rows["buckets"]], rows["bucket"].iat[0]
    joined, edges = label.copy(), []
    for a, b in zip(left[x[order]].tolist(), right[y[order]].tolist()):
        if (joined[a] != joined[b] and min(groups[a] & groups[b]) == bucket
                and similar(texts[a], texts[b], similarity)):
            edges.append((names[label[a]], names[label[b]]))
            joined[joined == joined[b]] = joined[a]
    return pd.DataFrame(edges, columns=["a", "b"])


def _joined_classes(members: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(component, whole) for the classes that links within a group join, from
    members (bucket, content, runs) and the classes so far."""
    known = staged(members.select("bucket", "content", "runs").join(classes, "content", "left")
                   .withColumn("component", F.coalesce("component", "content")), "grouped")
    counts = known.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("runs").alias("runs"))
    # In a group of up to three texts, the two leaders leave no pair out.
    split = (counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("runs").alias("all_runs"), F.max(F.struct("n", "component", "runs")).alias("main"))
             .where("n > 3 and n > main.n"))
    blocks = lambda n, runs: F.greatest(F.ceil(n / BLOCK), F.ceil(runs / BLOCK_RUNS))
    split = split.select("bucket", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("all_runs")).alias("blocks"),
                         blocks(F.col("n") - F.col("main.n"), F.col("all_runs") - F.col("main.runs")).alias("other_blocks"))
    wide = staged(known.join(split, "bucket").withColumn("other", F.col("component") != F.col("main")).drop("runs", "main"), "split")
    own = lambda n: F.pmod(F.xxhash64("content"), F.col(n))
    tasks = lambda n, task: F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), task)
    to = lambda low, high, left: F.struct(low.alias("low"), high.alias("high"), F.lit(left).alias("left"))
    dealt = F.when(F.col("other") & (F.col("blocks") > 1), F.concat(
        tasks("other_blocks", lambda i: to(i, own("blocks"), False)), tasks("blocks", lambda i: to(own("other_blocks"), i, True)))
    ).otherwise(tasks("other_blocks", lambda i: to(i, own("blocks"), False)))
    sent = (wide.join(wide.groupBy("content").agg(F.collect_set("bucket").alias("buckets")), "content").join(texts, "content")
            .select("bucket", "content", "component", "other", "buckets", "text", F.inline(dealt)))
    joins = sent.groupBy("bucket", "low", "high").applyInPandas(lambda rows: _joins(rows, similarity), "a binary, b binary")
    return components(staged(joins, "joins")).toDF("component", "whole")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-copies, a row per different (doc_id, text).

    Returns doc_id, text_hash, copies (rows alike), class_id (the smallest
    doc_id of the class), class_size (different rows in it) and kept (true for
    one row of each class, that with the smallest doc_id).  Texts without any
    word, null ones too, are classes of their own.  A null doc_id comes last
    in its class.  Columns besides doc_id and text are not looked at.
    """
    rows = staged(_sketched(docs), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "text_hash"))
    contents = rows.where("content is not null").groupBy("content").agg(first.alias("first"), F.first("runs").alias("runs"),
                                                                             F.first("sketches").alias("sketches"))
    in_a_row = lambda i: [F.get("sketches", (i + k) % SKETCHES) for k in range(3)]
    members = contents.select("content", "runs", "first", F.inline(F.transform("sketches", lambda one, i: F.struct(
        one.alias("bucket"), F.array(one, F.xxhash64(*in_a_row(i)[:2]), F.xxhash64(*in_a_row(i))).alias("groups")))))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = staged(members.join(shared, "bucket"), "candidates")
    wanted = members.select("content", "first.doc_id", "first.text_hash").distinct()
    keyed = _keyed(docs).toDF("_id", "text", "_hash")
    texts = staged(wanted.join(keyed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
                   .select("content", "text").dropDuplicates(["content"]), "texts")

    grouped = members.select(F.explode("groups").alias("group"), "content", "runs")
    one = F.struct("content", "runs")
    leaders = (grouped.groupBy("group").agg(F.array(F.min(one), F.max(one)).alias("leaders"))
               .select("group", F.explode("leaders").alias("leader")))
    # Texts whose lengths differ too much need no comparison.
    alike = F.least("runs", "leader.runs") + SIZE - 1 >= (F.greatest("runs", "leader.runs") + SIZE - 1) * similarity - 1e-6
    pairs = (grouped.join(leaders, "group").where((F.col("leader.content") != F.col("content")) & alike)
             .select(F.least("leader.content", "content").alias("a"), F.greatest("leader.content", "content").alias("b")).distinct())
    classes = components(_links(pairs, texts, similarity)).toDF("content", "component")
    joined = _joined_classes(members, classes, texts, similarity)
    alone = F.xxhash64("doc_id", "text_hash").cast("string").cast("binary")
    classed = (rows.groupBy("doc_id", "text_hash").agg(F.first("content").alias("content"), F.count("*").alias("copies"))
               .join(classes, "content", "left").withColumn("component", F.coalesce("component", "content", alone))
               .join(joined, "component", "left").withColumn("component", F.coalesce("whole", "component")))
    heads = classed.groupBy("component").agg(first.alias("head"), F.count("*").alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash"))
    return classed.join(heads, "component").select("doc_id", "text_hash", "copies", F.col("head.doc_id").alias("class_id"),
                                                   "class_size", kept.alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near-copies: one row of each class stays as it is."""
    found = staged(near_duplicates(docs, similarity).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), "copies"), "kept")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = packed(docs, "doc_id", "text").withColumn("_hash", F.xxhash64(text))
    kept = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left_semi")
    if not found.where("copies > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "_hash"])
    return unpacked(kept, docs.columns)
