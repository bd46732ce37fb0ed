import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gamelake.llm.packing import pack_documents, plan_sequences
from gamelake.llm.tokens import tokenizer_path


def replay(histogram, capacity):
    """Fill of every sequence when each piece is placed as the plan says."""
    plan, made = plan_sequences(histogram, capacity)
    rows = {(length, rank): tuple(rest) for length, rank, *rest in plan.tolist()}
    taken = defaultdict(list)
    for length in np.flatnonzero(histogram).tolist():
        for rank in range(histogram[length]):
            if (length, rank) in rows:
                first, (sequence, each, offset) = rank, rows[length, rank]
            s, k = divmod(rank - first, each)
            taken[sequence + s].append((offset + k * length, length))
    for spans in taken.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted(taken) == list(range(made))
    return made


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_tightly(seed):
    rng = np.random.default_rng(seed)
    capacity = [16, 64, 256, 256, 100, 512][seed]
    n = [50, 3000, 20_000, 40, 5000, 30_000][seed]
    lengths = np.minimum(capacity, 1 + rng.geometric([0.2, 0.05, 0.02, 0.01, 0.5, 0.01][seed], n))
    histogram = np.bincount(lengths, minlength=capacity + 1)
    made = replay(histogram, capacity)
    assert made <= max(lengths.sum() / capacity * 1.01 + 1, (lengths * 2 > capacity).sum())


def test_plan_of_nothing_and_of_one_length():
    assert plan_sequences(np.zeros(9, int), 8)[1] == 0
    histogram = np.zeros(9, int)
    histogram[5] = 7
    assert replay(histogram, 8) == 7


def test_documents_are_whole_in_their_sequences(spark):
    texts = [None, "", "one two three", "word " * 50, "word " * 64, "a b " * 8, "x", "a b " * 8] * 5
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string").repartition(3)
    rows = pack_documents(docs, tokenizer_path(), 1, capacity=16, with_ids=True).collect()
    plain, pieces, places = Tokenizer.from_file(tokenizer_path()), defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id or 0].append((r.start, r.piece, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        assert sum((p[2] for p in own), []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p[:2] for p in own] == [(16 * k, k) for k in range(len(own))]
    for spans in places.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 16
    assert len(places) <= -(-sum(r.length for r in rows) // 16) + 1


def test_pieces_hold_the_tokenizers_ids_whatever_the_capitals(spark):
    """Made-up texts whose small letters would join an accent or make a special token."""
    texts = ["J\u030c H\u0331 " * 9, "<|EndOfText|>"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_path(), 1, 16, with_ids=True).collect()
    for key, text in enumerate(texts):
        ids = [i for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == key for i in r.ids]
        assert ids == Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids + [1]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(), 1).count() == 0
