import random
import re
from collections import Counter

import pyarrow as pa

from gamelake.llm import near_duplicates as near_duplicates_module
from gamelake.llm.graph import components
from gamelake.llm.near_duplicates import Texts, drop_near_copies, near_duplicates, similar, sketches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(a, b):
    """Common words in order to all, by the textbook table; 0 if half of the runs of five words differ."""
    a, b = (WORD.findall((t or "").lower()) for t in (a, b))
    x, y = (Counter(tuple(t[i:i + 5]) for i in range(max(min(len(t), 1), len(t) - 4))) for t in (a, b))
    if (x & y).total() < (x | y).total() / 2:
        return 0
    row = [0] * (len(b) + 1)
    for x in a:
        row, old = [0], row
        for j, y in enumerate(b):
            row.append(old[j] + 1 if x == y else max(row[-1], old[j + 1]))
    return row[-1] / max(1, len(a) + len(b) - row[-1])


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"w{rng.randrange(900)}"] * rng.randint(0, 1)
    return " ".join(words)


def test_alignment_matches_the_table():
    rng = random.Random(7)
    seen = set()
    for n in range(400):
        words = [f"w{rng.randrange(12 if n % 2 else 900)}" for _ in range(rng.randint(1, 120))]
        a, b = " ".join(words), edited(rng, words, rng.randint(0, 1 + len(words) // 5))
        if n % 5 == 0:
            b = " ".join(b.split()[len(b.split()) // 9:] + b.split()[:len(b.split()) // 9])
        texts = Texts.of(pa.array([a, b]))
        assert similar(texts[0], texts[1]) == (brute(a, b) >= 0.8), (a, b)
        seen.add(similar(texts[0], texts[1]))
    assert seen == {True, False}


def test_copies_with_changed_words_are_found(spark):
    """Made-up texts of 100 words with 3 changed, and others that share a passage of 40 words only."""
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        words = [f"w{rng.randrange(5000)}" for _ in range(100)]
        copy = list(words)
        for at in rng.sample(range(100), 3):
            copy[at] = "changed"
        other = words[:40] + [f"w{rng.randrange(5000)}" for _ in range(60)]
        texts += [" ".join(words), " ".join(copy), " ".join(other)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sum(got[i + 1] == i for i in range(0, 450, 3)) >= 0.95 * 150
    assert all(got[i] == i for i in range(450) if i % 3 != 1)


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5)]
    parent = {v: v for e in edges for v in e if e[0] != e[1]}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        if a != b:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {v: root(v) for v in parent}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_classes_match_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", "...", "One word", "one WORD!", "alone"]
    for family in range(25):  # made-up families of near and not so near copies
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randint(8, 200))]
        texts += [edited(rng, words, rng.randint(0, 1 + len(words) // 60)) for _ in range(rng.randint(1, 6))]
    shared = " ".join(f"p{i}" for i in range(60))
    texts += [shared + " " + " ".join(f"q{i}x{j}" for j in range(60)) for i in range(20)]
    docs = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string, content string").repartition(4)).collect()}
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and brute(texts[i], texts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) < len(texts) - 20
    assert [got[i].class_id for i in range(len(texts))] == label
    assert all(got[i].kept == (label[i] == i) and got[i].class_size == label.count(label[i]) for i in range(len(texts)))


def test_repeated_rows_and_nothing(spark):
    text = "these are more than five words in a row"
    rows = [(1, text), (1, text), (1, "other text"), (None, text), (0, text + "!")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1 if r.doc_id is None else r.doc_id, r.copies, r.class_id, r.kept) for r in got) == [
        (-1, 1, 0, False), (0, 1, 0, True), (1, 1, 1, True), (1, 2, 0, False)]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(0, text + "!"), (1, "other text")]
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(nothing).count() == 0 and drop_near_copies(nothing).count() == 0


def test_members_far_from_every_leader_are_linked(spark, monkeypatch):
    """Made-up copies that differ from the original in many places, but each from some other in few."""
    rng = random.Random(5)
    texts = []
    for family in range(4):
        words = [f"f{family}w{i}" for i in range(300)]
        for step in range(40):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = words[rng.randrange(300)] = f"f{family}new{step}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(near_duplicates_module, "SKETCHES", 1)  # a text is in one group only
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 4, raising=False)
    each = Texts.of(pa.array(texts))
    groups = sketches(each.runs, each.offsets)[:, 0]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and groups[i] == groups[j] and similar(each[i], each[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(label))
