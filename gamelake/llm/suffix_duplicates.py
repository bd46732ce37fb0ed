"""Removal of repeated byte strings by a distributed merge sort of suffixes.

Every string of ``LENGTH`` bytes has an anchor: of the ``ANCHOR``-byte strings
in it, that with the smallest hash.  Equal strings have equal anchors at equal
places, so only suffixes that start at an anchor need sorting, about one in
eighteen, and of those only the ones whose anchor stands in another text too.

Each task sorts these suffixes, followed by what stands before them read
backwards, and writes them front-coded: how many bytes a suffix shares with the
one before, and the rest.  Runs are exchanged by anchor.  A loser tree merges
the runs and keeps, for every contender, the prefix it is known to share with
the last winner; such bytes are never compared again.  What neighbours share on
both sides of an anchor tells which strings around it are equal, and all but
those of the smallest document are repeats.

All suffixes of an anchor are merged in one task.  For anchors with more than a
task should hold, each string around them is a row instead, and Spark finds the
smallest document of every string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.shingles import BASE, mix
from gamelake.llm.storage import staged
from gamelake.llm.tokens import text_bytes, text_column, text_slices

LENGTH = 50
ANCHOR = 16              # bytes of an anchor
SLICE = 2 << 20          # bytes of text handled at once
RANGE_BYTES = 8 << 20    # text whose suffixes are merged together, about
BUFFERED = 100_000       # merged suffixes compared at once, and the rest of their last anchor
SPELLED = 1 << 16        # strings around common anchors written at once
COMMON = 200_000         # suffixes of one anchor that are merged in a task, at most
NO_ID = 2 ** 63 - 1      # stands for a null doc_id, which comes last
RUN = "span int, docs binary, hashes binary, places binary, nearest binary, farthest binary, shared binary, rests binary"


def anchors(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes within a text: their
    hashes, places and texts, and how far before an anchor the nearest and the
    farthest of its strings start."""
    if len(raw) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))
    least, size, power = raw.astype(np.uint64) + np.uint64(1), 1, BASE
    while size < ANCHOR:
        least = least[:-size] * np.uint64(power) + least[size:]
        size, power = 2 * size, power * power % (1 << 64)
    hashes = least = mix(least)
    ahead = np.zeros(len(least), np.int16)
    size, window = 1, length - ANCHOR + 1
    while size < window:
        step = min(size, window - size)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        ahead = np.where(right, ahead[step:] + np.int16(step), ahead[:-step])
        size += step
    start = np.flatnonzero((np.arange(len(raw)) + length <= np.repeat(offsets[1:], np.diff(offsets)))[:len(least)])
    place = start + ahead[start]
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    last = np.append(new[1:], len(place))[:len(new)] - 1
    at = place[new]
    return hashes[at], at, np.searchsorted(offsets, at, "right") - 1, at - start[last], at - start[new]


def sorted_suffixes(raw: np.ndarray, at: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the suffixes at anchors, the bytes each shares with the one
    before, and their bytes: those from the anchor on, then those before it,
    backwards.  Bytes that belong to no string of the anchor are zero."""
    before = length - ANCHOR
    padded = np.concatenate([np.zeros(before, np.uint8), raw, np.zeros(length, np.uint8)])
    after, back = np.arange(length), np.arange(before)
    strings = np.concatenate([
        np.where(after < (length - nearest)[:, None], padded[at[:, None] + before + after], 0),
        np.where(back < farthest[:, None], padded[at[:, None] + before - 1 - back], 0)], axis=1).astype(np.uint8)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")
    strings = strings[order]
    differ = strings[1:] != strings[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return order, np.append(0, shared)[:len(order)].astype(np.uint8), strings


class Run:
    """Reads a front-coded run, a suffix at a time."""

    def __init__(self, shared: bytes, rests: bytes, length: int):
        self.shares, self.rests, self.length = shared, rests, length
        self.at, self.read, self.now = -1, 0, b""

    def next(self) -> int:
        """Go on; returns the bytes shared with the suffix before, or -1 at the end."""
        self.at += 1
        if self.at == len(self.shares):
            return -1
        shared = self.shares[self.at]
        end = self.read + self.length - shared
        self.now, self.read = self.now[:shared] + self.rests[self.read:end], end
        return shared


def merged(runs: list[Run]) -> Iterator[tuple[Run, int]]:
    """Each run that wins, in order, with the bytes its suffix shares with the last winner's."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    known = [run.next() for run in runs] + [-1] * (size - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser.  What the loser shares with the winner is its new known prefix."""
        x, y = known[a], known[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        s, t = runs[a].now, runs[b].now
        if s == t:
            known[b] = len(s)
            return a, b
        bits = (int.from_bytes(s[x:]) ^ int.from_bytes(t[x:])).bit_length()
        shared = len(s) - -(-bits // 8)
        if s < t:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while known[best] >= 0:
        yield runs[best], known[best]
        known[best] = runs[best].next()
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated(docs: np.ndarray, shared: np.ndarray, before: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, length: int) -> np.ndarray:
    """Which strings around merged suffixes a smaller document has too: a row
    per suffix, a column per distance between string and anchor."""
    columns = np.ascontiguousarray(before)
    order = np.argsort(columns.view(f"S{columns.shape[1]}").ravel(), kind="stable")
    differ = columns[order[1:]] != columns[order[:-1]]
    alike = np.append(0, np.where(differ.any(1), differ.argmax(1), columns.shape[1]))
    found = np.zeros((len(docs), length - ANCHOR + 1), bool)
    left = np.empty(len(docs), np.int64)
    for distance in range(found.shape[1]):
        left[order] = np.cumsum(alike < distance)
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        if not len(rows):
            continue
        same = np.cumsum(shared < length - distance)[rows] * (len(docs) + 1) + left[rows]
        ranked = np.lexsort([docs[rows], same])
        same, rows = same[ranked], rows[ranked]
        new = np.append(True, same[1:] != same[:-1])
        least = docs[rows[np.flatnonzero(new)]][np.cumsum(new) - 1]
        found[rows, distance] = docs[rows] > least
    return found


def _repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Where strings start that a smaller document has too, as first and last places."""
    runs = [Run(shared, rests, 2 * length - ANCHOR) for shared, rests in zip(rows["shared"], rows["rests"])]
    begins = dict(zip(map(id, runs), np.cumsum([0, *(len(run.shares) for run in runs)]).tolist()))
    docs, hashes = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("docs", "hashes"))
    places, nearest, farthest = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("places", np.int32), ("nearest", np.int16), ("farthest", np.int16)))
    found, at, shares, before = [], [], [], []

    def close() -> None:
        i = np.array(at, np.int64)
        flags = repeated(docs[i], np.array(shares), np.frombuffer(b"".join(before), np.uint8).reshape(len(at), -1), nearest[i], farthest[i], length)
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        row = i[row]
        found.append(pd.DataFrame({"doc": docs[row], "text_hash": hashes[row], "first": places[row] - far + 1, "last": places[row] - near}))
        at.clear(), shares.clear(), before.clear()

    for run, shared in merged(runs):
        if shared < ANCHOR and len(at) >= BUFFERED:
            close()
        at.append(begins[id(run)] + run.at)
        shares.append(shared)
        before.append(run.now[length:])
    close()
    return pd.concat(found)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _shared_anchors(keyed: DataFrame, length: int) -> DataFrame:
    """Per text_hash, the anchors that another text has too: those to merge, and the common ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(text_column(batch), SLICE):
                hashes, _, doc, _, _ = anchors(*text_bytes(texts), length)
                own, hashes = np.asarray(batch.column(0))[row + doc], hashes.view(np.int64)
                order = np.lexsort([own, hashes])
                new = np.append(True, (np.diff(own[order]) != 0) | (np.diff(hashes[order]) != 0))[:len(own)]
                first = np.flatnonzero(new)
                once = order[first]
                yield pa.RecordBatch.from_pydict({"anchor": hashes[once], "text_hash": own[once], "n": np.diff(np.append(first, len(own)))})

    same = Window.partitionBy("anchor")
    found = keyed.select("text_hash", "text").mapInArrow(find, "anchor long, text_hash long, n long")
    few = F.col("all") <= COMMON
    return (found.withColumns({"shared": F.min("text_hash").over(same) != F.max("text_hash").over(same), "all": F.sum("n").over(same)}).where("shared")
            .groupBy("text_hash").agg(F.collect_set(F.when(few, F.col("anchor"))).alias("anchors"), F.collect_set(F.when(~few, F.col("anchor"))).alias("common")))


def _common_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Where strings around common anchors start that a smaller document has
    too, from (doc, text_hash, text, common)."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (np.asarray(batch.column(i)) for i in (0, 1))
            for row, part in text_slices(text_column(batch), SLICE):
                raw, offsets = text_bytes(part)
                anchor, at, doc, nearest, farthest = anchors(raw, offsets, length)
                some = np.flatnonzero(np.isin(anchor, np.asarray(batch.column(3).slice(row, len(part)).flatten()).view(np.uint64)))
                sizes = (farthest - nearest + 1)[some]
                own = np.repeat(some, sizes)
                starts = at[own] - farthest[own] + np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                for first in range(0, len(own), SPELLED):
                    start, owner = starts[first:first + SPELLED], doc[own[first:first + SPELLED]]
                    ends = np.arange(len(start) + 1, dtype=np.int32) * np.int32(length)
                    strings = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(raw[start[:, None] + np.arange(length)])])
                    yield pa.RecordBatch.from_pydict({"doc": ids[row + owner], "text_hash": hashes[row + owner], "first": start - offsets[owner], "string": strings})

    strings = texts.mapInArrow(spell, "doc long, text_hash long, first long, string binary")
    # Staged, so that Spark can split the join at strings that most texts have.
    least = staged(strings.groupBy("string").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("most > least").drop("most"), "strings")
    return strings.join(least, "string").where("doc > least").select("doc", "text_hash", "first", F.col("first").alias("last"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller doc_id.

    Returns a row per document: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes), kept (the bytes left; a cut may fall within a character)
    and kept_sha256.  A null text is an empty one; a null doc_id is larger than
    any other; rows of equal doc_id don't affect each other.  Other columns are
    not looked at.  ``length`` is at least ``ANCHOR``.

    Of equal texts only that of the smallest document is sorted; the others are
    repeats from end to end.
    """
    keyed = _keyed(docs)
    sizes = staged(keyed.select("doc", "text_hash", F.octet_length("text").alias("n_bytes")), "sizes")
    ranges = -(-(sizes.agg(F.sum("n_bytes")).first()[0] or 0) // RANGE_BYTES) or 1
    firsts = sizes.where(F.col("n_bytes") >= length).groupBy("text_hash", "n_bytes").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
    copies = (sizes.join(firsts.where("most > least"), ["text_hash", "n_bytes"]).where("doc > least")
              .select("doc", "text_hash", F.lit(0).cast("long").alias("first"), (F.col("n_bytes") - length).cast("long").alias("last")))
    wanted = staged(_shared_anchors(keyed, length).join(firsts, "text_hash").select(F.col("least").alias("doc"), "text_hash", "anchors", "common"), "anchors")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (np.asarray(batch.column(i)) for i in (0, 1))
            for row, texts in text_slices(text_column(batch), SLICE):
                raw, offsets = text_bytes(texts)
                anchor, at, doc, nearest, farthest = anchors(raw, offsets, length)
                shared = np.isin(anchor, np.asarray(batch.column(3).slice(row, len(texts)).flatten()).view(np.uint64))
                span = (mix(anchor) % np.uint64(ranges)).astype(np.int64)
                rows = []
                for one in np.unique(span[shared]):
                    some = np.flatnonzero(shared & (span == one))
                    order, same, strings = sorted_suffixes(raw, at[some], nearest[some], farthest[some], length)
                    some = some[order]
                    rows.append({"span": int(one), "docs": ids[row + doc[some]].tobytes(), "hashes": hashes[row + doc[some]].tobytes(),
                                 "places": (at[some] - offsets[doc[some]]).astype(np.int32).tobytes(),
                                 "nearest": nearest[some].astype(np.int16).tobytes(), "farthest": farthest[some].astype(np.int16).tobytes(),
                                 "shared": same.tobytes(), "rests": strings[np.arange(strings.shape[1]) >= same[:, None]].tobytes()})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("span", pa.int32()), *((n, pa.binary()) for n in rows[0] if n != "span")]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for place in places or []:
                    change[place["first"]] += 1
                    change[place["last"] + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append({"doc_id": None if doc == NO_ID else doc, "n_bytes": len(data), "n_removed": int(gone.sum()),
                             "n_spans": int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()),
                             "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    # Both joins deal the texts out by the same key, so Spark moves them once.
    runs = keyed.join(wanted, ["doc", "text_hash"]).select("doc", "text_hash", "text", "anchors").mapInArrow(sort, RUN)
    repeats = runs.groupBy("span").applyInPandas(lambda rows: _repeats(rows, length), "doc long, text_hash long, first long, last long")
    common = wanted.where(F.size("common") > 0)
    if not common.isEmpty():
        repeats = repeats.union(_common_repeats(keyed.join(common, ["doc", "text_hash"]).select("doc", "text_hash", "text", "common"), length))
    places = repeats.union(copies).groupBy("doc", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    return (keyed.join(places, ["doc", "text_hash"], "left").select("doc", "text", "places")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
