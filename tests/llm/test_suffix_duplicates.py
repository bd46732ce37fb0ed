import hashlib
import random
from collections import Counter

import numpy as np

from gamelake.llm import suffix_duplicates
from gamelake.llm.suffix_duplicates import Run, anchors, merged, remove_repeats, sorted_suffixes


def brute(rows, length):
    """Removed bytes per row, from a table of each string's smallest document."""
    data = [((2 ** 63 if i is None else i), (t or "").encode()) for i, t in rows]
    least = {}
    for doc, text in data:
        for p in range(len(text) - length + 1):
            s = text[p:p + length]
            least[s] = min(least.get(s, doc), doc)
    out = []
    for (doc, text), (key, _) in zip(data, rows):
        gone = set()
        for p in range(len(text) - length + 1):
            if least[text[p:p + length]] < doc:
                gone.update(range(p, p + length))
        kept = bytes(c for p, c in enumerate(text) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        out.append((key, len(text), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_merge_knows_what_is_shared():
    rng = np.random.default_rng(1)
    runs, every = [], []
    for _ in range(5):
        raw = rng.integers(97, 99, 80).astype(np.uint8)
        at = np.arange(0, 60)
        order, shared, strings = sorted_suffixes(raw, at, np.zeros(60, int), np.minimum(at, 4), 20)
        assert sorted(order) == list(at)
        keys = [s.tobytes() for s in strings]
        assert keys == sorted(raw[p:p + 20].tobytes().ljust(20, b"\0") + raw[max(p - 4, 0):p][::-1].tobytes().ljust(4, b"\0") for p in at)
        every += keys
        runs.append(Run(shared.tobytes(), b"".join(s[n:] for s, n in zip(keys, shared)), 24))
    last, got = b"", []
    for run, shared in merged(runs):
        assert shared == next((i for i, (x, y) in enumerate(zip(last, run.now)) if x != y), min(len(last), 24))
        last = run.now
        got.append(last)
    assert got == sorted(every)


def test_equal_strings_have_equal_anchors():
    rng = np.random.default_rng(2)
    raw = np.tile(rng.integers(97, 99, 90), 5).astype(np.uint8)
    raw[200] = 120
    offsets = np.array([0, 0, 140, 170, 450])
    seen, strings = {}, 0
    for _, at, doc, nearest, farthest in zip(*anchors(raw, offsets, 50)):
        for distance in range(nearest, farthest + 1):
            start = at - distance
            assert offsets[doc] <= start and start + 50 <= offsets[doc + 1]
            assert seen.setdefault(raw[start:start + 50].tobytes(), distance) == distance
            strings += 1
    assert strings == (140 - 49) + (280 - 49)


def test_same_as_a_table_of_all_strings(spark, monkeypatch):
    rng = random.Random(6)
    parts = ["".join(rng.choice("abé ") for _ in range(rng.randint(5, 90))) for _ in range(12)]  # made-up passages
    texts = [None, "", "short", "x" * 120, "x" * 90, *("".join(rng.choice(parts) for _ in range(rng.randint(1, 6))) for _ in range(60))]
    rows = [(i * 7 % 65, t) for i, t in enumerate(texts)] + [(None, texts[9]), (3, texts[9]), (3, texts[9])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, place string").repartition(4)
    for size, buffered, common in ((4 << 20, 100_000, 200_000), (1000, 1, 200_000), (1000, 1, 3)):
        monkeypatch.setattr(suffix_duplicates, "COMMON", common)
        monkeypatch.setattr(suffix_duplicates, "RANGE_BYTES", size)
        monkeypatch.setattr(suffix_duplicates, "BUFFERED", buffered)
        got = remove_repeats(docs).drop("kept").collect()
        assert sorted(map(tuple, got), key=repr) == brute(rows, 50)


def test_common_anchors_are_not_merged_in_a_task(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = word(130)
    rows = [(i, word(rng.randint(0, 60)) + passage + word(rng.randint(0, 60))) for i in range(50)]  # made-up texts around one passage
    rows += [(50 + i, rows[i][1][:40] + word(30)) for i in range(5)]
    whole = suffix_duplicates._repeats

    def bounded(part, length):
        runs = [Run(shared, rests, 2 * length - suffix_duplicates.ANCHOR) for shared, rests in zip(part["shared"], part["rests"])]
        assert max(Counter(run.now[:suffix_duplicates.ANCHOR] for run, _ in merged(runs)).values()) <= 20
        return whole(part, length)

    monkeypatch.setattr(suffix_duplicates, "COMMON", 20, raising=False)
    monkeypatch.setattr(suffix_duplicates, "_repeats", bounded)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).drop("kept").collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows, 50)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
