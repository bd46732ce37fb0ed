"""Packing documents into training sequences by length patterns.

Which documents share a sequence depends only on their lengths, so the plan
is made from the length histogram, which has as many entries as a sequence
has tokens however many documents there are:

1. enumerate patterns of up to four lengths that fill a sequence exactly;
2. fit non-negative repeat counts to the histogram by least squares;
3. round them down and take the lengths they use off the histogram;
4. pack what is left best-fit, longest first, whole runs of equal lengths at
   a time.

Every piece has a rank among the pieces of its length; the plan maps ranges
of ranks to sequences and offsets, so all pieces are placed in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.storage import staged
from gamelake.llm.tokens import encode_documents, text_column

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
RANK_BITS = 44


def exact_patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of two to four present lengths whose sum is ``capacity``, as
    rows padded with 0.  One length runs over all, the next are taken from a
    few quantiles of the histogram, the last completes the sum."""
    present = np.flatnonzero(histogram[:capacity])
    if not len(present):
        return np.zeros((0, 4), np.int64)
    share = np.cumsum(histogram[present]) / histogram[present].sum()
    typical = lambda n: np.unique(present[np.searchsorted(share, (np.arange(n) + 0.5) / n)])
    middles = [(), *((b,) for b in typical(16)), *combinations_with_replacement(typical(6), 2)]
    found = []
    for middle in middles:
        last = capacity - present - sum(middle)
        keep = (last > 0) & (last <= present)
        keep[keep] = histogram[last[keep]] > 0
        rows = np.zeros((int(keep.sum()), 4), np.int64)
        rows[:, 0], rows[:, 1] = present[keep], last[keep]
        for i, b in enumerate(middle):
            rows[:, 2 + i] = b
        found.append(np.sort(rows, axis=1))
    return np.unique(np.concatenate(found), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest to the histogram:
    projected gradient steps, each length scaled by the patterns that use it."""
    used = np.bincount(patterns.ravel(), minlength=len(histogram)).astype(float)
    used[0] = np.inf
    scale = 1 / np.maximum(used, 1)
    size = (patterns > 0).sum(1)
    repeats = np.zeros(len(patterns))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 4), len(histogram))
        repeats = np.maximum(0, repeats + ((histogram - made) * scale)[patterns].sum(1) / size)
    return repeats


def plan_sequences(histogram: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The plan for ``histogram[length]`` pieces, and its number of sequences.

    Rows: length, first rank, first sequence, pieces of this length per
    sequence, offset of the first.  A row holds until the next one's rank.
    """
    left = histogram.astype(np.int64).copy()
    next_rank = np.zeros(len(left), np.int64)
    rows, made = [], 0

    def place(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, next_rank[length], sequence, each, offset))
        next_rank[length] += count
        left[length] -= count

    if left[capacity]:
        made = int(left[capacity])
        place(capacity, made, 0, 1, 0)
    patterns = exact_patterns(left, capacity)
    repeats = np.floor(fit_repeats(patterns, left) + 1e-9).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    for i in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())]:
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        count = int(min(repeats[i], (left[lengths] // times).min()))
        if count:
            offset = 0
            for length, each in zip(lengths.tolist(), times.tolist()):
                place(length, count * each, made, each, offset)
                offset += length * each
            made += count

    # Sequences with room: space -> runs of (first sequence, count).
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    spaces: list[int] = []

    def leave_open(space: int, sequence: int, count: int) -> None:
        if space and count:
            if not open_runs[space]:
                insort(spaces, space)
            open_runs[space].append((sequence, count))

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                sequence, count = open_runs[space].pop()
                if not open_runs[space]:
                    del spaces[at]
            else:
                space, sequence = capacity, made
                count = -(-int(left[length]) // (capacity // length))
                made += count
            each = space // length
            full = min(count, int(left[length]) // each)
            if full:
                place(length, full * each, sequence, each, capacity - space)
                leave_open(space - each * length, sequence, full)
            if full < count:
                some = int(left[length])  # fewer than one sequence takes
                if some:
                    place(length, some, sequence + full, some, capacity - space)
                    leave_open(space - some * length, sequence + full, 1)
                    full += 1
                leave_open(space, sequence + full, count - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5), made


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode the texts and cut those of over ``capacity`` tokens into pieces.

    ``part`` and ``nth`` number the pieces of equal length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index("doc_id"))
            for first, ids, offsets in encode_documents(text_column(batch), tokenizer, end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                begin = offsets[doc] + start
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                columns = {
                    "doc_id": keys.take(pa.array(first + doc)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start), "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(begin, length)], pa.int64()),
                    "part": pa.array(np.full(len(doc), part, np.int32)), "nth": pa.array(nth)}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)),
                                                              pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, PIECES + ", ids array<int>" * with_ids))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   with_ids: bool = False) -> DataFrame:
    """Place every document, closed by ``end_id``, in sequences of ``capacity`` tokens.

    Returns a row per piece with its ``sequence_id`` and ``offset``, and its
    ids if asked for.  A null text is an empty one, of its end id only; a null
    doc_id and repeated rows are placed like any other; an empty table gives
    an empty result; other columns are not looked at.
    """
    pieces = staged(token_pieces(docs, tokenizer, end_id, capacity, with_ids), "pieces")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length at most
        histogram[row.length] = row.n
    plan, _ = plan_sequences(histogram, capacity)
    keys = (plan[:, 0] << RANK_BITS) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            length = np.asarray(column["length"])
            rank = np.asarray(column["nth"]) + np.asarray(column["earlier"])
            row = plan[np.searchsorted(keys, (length << RANK_BITS) + rank, "right") - 1]
            sequence, within = np.divmod(rank - row[:, 1], row[:, 3])
            kept = {n: column[n] for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            kept |= {"sequence_id": pa.array(row[:, 2] + sequence), "offset": pa.array(row[:, 4] + within * length)}
            yield pa.RecordBatch.from_pydict(kept | ({"ids": column["ids"]} if with_ids else {}))

    return pieces.join(starts, ["length", "part"]).mapInArrow(place, PLACED + ", ids array<int>" * with_ids)
