import random
import re

import numpy as np

from gamelake.llm import decontamination
from gamelake.llm.decontamination import find_benchmark_text
from gamelake.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, size=10):
    """Per text: words, hit words, items; each window is tried at each word."""
    out = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            n = min(size, len(w))
            for i in range(len(w) - n + 1) if n else ():
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == w[i:i + n]:
                        hit.update(range(j, j + n))
                        names.update([name] if name is not None else [])
        out.append((own, hit, sorted(names)))
    return out


def test_index_finds_all_places():
    rng = np.random.default_rng(3)
    for _ in range(20):
        text = rng.integers(0, 4, rng.integers(1, 200))
        assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        index = FMIndex(text)
        patterns = np.array([[1, 2, 0], [3, 3, 3], [2, 0, 0], [1, 1, 1], [9, 1, 0]])
        lengths = (patterns > 0).sum(1)
        found, low, high = index.search(patterns, lengths)
        got = {int(p): sorted(index.locate(np.arange(a, b)).tolist()) for p, a, b in zip(found, low, high)}
        for i, (p, n) in enumerate(zip(patterns, lengths)):
            want = [j for j in range(len(text) - n + 1) if (text[j:j + n] == p[:n]).all()]
            assert got.get(i, []) == want


def case():
    """Made-up documents and items over few words, so that matches abound."""
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice(["One", "two", "é2", "vier"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(1, some(30)), (2, some(12)), (2, some(11)), (10, some(7)), (None, some(14)), (5, None), (6, " -- "), (7, some(10))]
    texts = [None, "", "...", *(some(rng.randint(1, 60)) + rng.choice([i[1] or "" for i in items]) + some(5) for _ in range(60))]
    texts += [texts[-1], items[0][1] * 40]
    return texts, items


def test_same_as_trying_every_window(spark, monkeypatch):
    texts, items = case()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute(texts, [(None if i is None else str(i), t) for i, t in items])
    assert sum(bool(hit) for _, hit, _ in want) > 20
    for size in (1 << 20, 300):  # one block, then several passes
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        for r in find_benchmark_text(docs, benchmark, text="cut").collect():
            own, hit, names = want[r.doc_id]
            assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), names)
            spans = list(zip(r.hits[::2], r.hits[1::2]))
            assert {w for a, b in spans for w in range(a, b)} == hit
            assert words(r.text) == [w for i, w in enumerate(own) if i not in hit]
            assert hit or r.text == texts[r.doc_id]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_text(docs, items).collect()] == [0]
    assert find_benchmark_text(docs.limit(0), items).count() == 0
