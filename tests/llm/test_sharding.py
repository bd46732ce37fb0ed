import itertools
import random
import zlib
from collections import defaultdict

from gamelake.llm.sharding import assign_shards, difference, write_shards


def test_differencing_is_close_to_the_best_split():
    for seed in range(20):
        rng = random.Random(seed)
        sizes = [rng.randint(1, 60) for _ in range(9)]
        place, sums = difference([[s, 0, 0] for s in sizes])
        got = [0, 0, 0]
        for s, row in zip(sizes, place):
            got[row[0]] += s
            assert sorted(row) == [0, 1, 2]
        assert sorted(got, reverse=True) == sums
        best = min(max(sum(s for s, p in zip(sizes, deal) if p == k) for k in range(3))
                   for deal in itertools.product(range(3), repeat=9))
        assert max(got) <= best * 7 / 6


def test_groups_stay_together_and_bytes_are_even(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", "é" * 40, *("copy " * 30 for _ in range(20)), *("t" * rng.randint(0, 400) + str(i) for i in range(3000))]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, slot string, size int").repartition(5)
    rows = assign_shards(docs).collect()
    shards, of_text, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards[r.shard] += r["size"]
        of_text[data].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(shards) == list(range(8)) and max(shards.values()) - min(shards.values()) <= 2
    write_shards(docs, str(tmp_path / "out"))
    kept = spark.read.parquet(str(tmp_path / "out"))
    assert kept.count() == len(texts) and {r.doc_id: r.shard for r in kept.collect()} == {r.doc_id: r.shard for r in rows}


def test_small_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema)).count() == 0
    one = assign_shards(spark.createDataFrame([(None, "a")], schema)).collect()
    assert [(r.doc_id, r.slot) for r in one] == [(None, 0)]
