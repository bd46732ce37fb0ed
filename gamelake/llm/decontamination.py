"""Finding and cutting benchmark text out of training documents.

A window is ten consecutive words of a benchmark item (all of a shorter
item's).  Each slice of a document shard gets an FM-index over its words, all
windows are searched in it at once, and the places found merge into spans.
Words that no benchmark item has cannot be in a match; only runs of benchmark
words that are long enough for a window are indexed.

The benchmark goes to the tasks in blocks of bounded size.  Each block is a
pass over the documents that adds to the spans of the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelake.llm.fm_index import FMIndex
from gamelake.llm.storage import staged
from gamelake.llm.tokens import text_bytes, text_column, text_slices
from gamelake.llm.words import find_words

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text sent to the tasks at once

FOUND = "n_words long, n_hit long, items array<string>, hits array<int>"


class Windows:
    """The distinct windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = find_words(pa.array([text for _, text in items], pa.string()))
        values = words.values().take(pa.array(np.arange(0, 2 * len(words.starts), 2))).dictionary_encode()
        self.vocabulary = values.dictionary
        code = values.indices.to_numpy() + 1
        rows, owners = [], []
        for (name, _), a, b in zip(items, words.docs[:-1], words.docs[1:]):
            size = min(window, b - a)
            if size:
                own = np.zeros((b - a - size + 1, window), np.int64)
                own[:, :size] = np.lib.stride_tricks.sliding_window_view(code[a:b], size)
                rows.append(own)
                owners += [name] * len(own)
        every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
        self.patterns, which = np.unique(every, axis=0, return_inverse=True)
        self.lengths = (self.patterns > 0).sum(1)
        self.names = sorted({o for o in owners if o is not None})
        number = {name: i for i, name in enumerate(self.names)}
        pairs = np.unique([(w, number[o]) for w, o in zip(which.ravel(), owners) if o is not None] or np.zeros((0, 2), int), axis=0)
        self.owners = pairs[:, 1]
        self.owner_starts = np.searchsorted(pairs[:, 0], np.arange(len(self.patterns) + 1))

    def occurrences(self, code: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows found among coded words (0: not in the benchmark), and their first words."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.patterns) or not len(code):
            return none
        edge = np.zeros(len(code) + 1, bool)
        edge[docs] = edge[0] = edge[-1] = True
        edge[:-1] |= code == 0
        edge[1:] |= code == 0
        bounds = np.flatnonzero(edge)
        first, size = bounds[:-1], np.diff(bounds)
        keep = (size >= self.lengths.min()) & (code[first] > 0)
        first, size = first[keep], size[keep]
        if not len(first):
            return none
        # Runs in a row, each followed by a 0 that no window passes.
        ends = np.cumsum(size + 1)
        place = np.repeat(first - (ends - size - 1), size + 1) + np.arange(ends[-1])
        place[ends - 1] = -1
        index = FMIndex(np.where(place >= 0, code[place], 0))
        found, low, high = index.search(self.patterns, self.lengths)
        counts = high - low
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(found, counts), place[index.locate(rows)]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _scan(docs: DataFrame, windows: Windows, text: str | None) -> DataFrame:
    """One pass.  ``text``: None to drop it, "whole" to keep it, "cut" to remove the spans."""
    kept = [f for f in docs.schema.fields if f.name not in ("hits", "items", "n_words", "n_hit") and (text or f.name != "text")]
    again = "hits" in docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for row, texts in text_slices(text_column(batch)):
                part = batch.slice(row, len(texts))
                words = find_words(texts)
                code = pc.fill_null(pc.index_in(words.values(), windows.vocabulary), -1).to_numpy()[::2][:len(words.starts)] + 1
                which, at = windows.occurrences(code, words.docs)
                change = np.zeros(len(code) + 1, np.int64)
                np.add.at(change, at, 1)
                np.subtract.at(change, at + windows.lengths[which], 1)
                hit = np.cumsum(change)[:-1] > 0
                items = [set() for _ in range(len(texts))]
                if len(which):
                    counts = windows.owner_starts[which + 1] - windows.owner_starts[which]
                    doc = np.repeat(np.searchsorted(words.docs, at, "right") - 1, counts)
                    owner = windows.owners[_spread(windows.owner_starts[which], counts)]
                    for d, o in np.unique(np.stack([doc, owner], 1), axis=0):
                        items[d].add(windows.names[o])
                if again:
                    for d, (spans, more) in enumerate(zip(part["hits"].to_pylist(), part["items"].to_pylist())):
                        items[d].update(more)
                        for a, b in zip(spans[::2], spans[1::2]):
                            hit[words.docs[d] + a:words.docs[d] + b] = True
                total = np.append(0, np.cumsum(hit))[words.docs]
                # Ends of merged spans: where hit words begin and stop, anew in each document.
                step = np.zeros(len(hit) + 1, bool)
                step[1:-1] = hit[1:] != hit[:-1]
                step[0], step[-1] = True, True
                step[words.docs] = True
                cuts = np.flatnonzero(step)
                inside = hit[cuts[:-1]] if len(hit) else np.zeros(0, bool)
                first, last = cuts[:-1][inside], cuts[1:][inside]
                owner = np.searchsorted(words.docs, first, "right") - 1
                flat = np.stack([first, last], 1) - words.docs[owner][:, None]
                columns = {f.name: part.column(names.index(f.name)) for f in kept}
                if text == "cut" and len(first):
                    cut = cut_bytes(texts, words.starts[first], words.ends[last - 1])
                    columns["text"] = pc.if_else(pc.is_valid(columns["text"]), cut, None)
                columns |= {
                    "n_words": pa.array(np.diff(words.docs)), "n_hit": pa.array(np.diff(total)),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    "hits": pa.ListArray.from_arrays(
                        pa.array(2 * np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)),
                        pa.array(flat.ravel().astype(np.int32)))}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(scan, StructType([*kept, *StructType.fromDDL(FOUND).fields]))


def cut_bytes(texts: pa.StringArray, first: np.ndarray, last: np.ndarray) -> pa.StringArray:
    """The texts without the byte ranges from ``first`` to ``last`` ."""
    raw, offsets = text_bytes(texts)
    keep = np.ones(len(raw), bool)
    keep[_spread(first, last - first)] = False
    left = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(left), pa.py_buffer(raw[keep]))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str | None = "whole") -> DataFrame:
    """Add to every document n_words, n_hit (words inside any window that
    occurs), items (benchmark item_ids with occurring windows, as strings) and
    hits (the merged spans: first word, end word, and so on).

    ``text`` "cut" removes the spans from the texts, "whole" keeps them, None
    drops the column.  A null text has no words and stays null; null and empty
    items have no windows; items without an id find text but are not listed.
    Columns of the four added names are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = docs.drop("n_words", "n_hit", "items", "hits")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        last = block == blocks - 1
        found = _scan(found, Windows([tuple(r) for r in own], window), text if last else "whole")
        found = found if last else staged(found, "decontaminated")
    return found
