import hashlib
import random

from gamelake.llm.digests import joined_sha256
from gamelake.llm.prefix_trie import conversation_trie
from gamelake.llm.tree_sums import subtree_sums


def test_sums_over_deep_and_wide_trees(spark):
    pick = random.Random(5)
    # One root, a chain of 70 nodes, branches anywhere, and a second tree of one node.
    parents = {0: None, **{n: n - 1 for n in range(1, 70)}, **{n: pick.randrange(n) for n in range(70, 200)}, 200: None}
    sums = {n: [1, n] for n in parents}
    for n in sorted(parents, reverse=True):
        if parents[n] is not None:
            sums[parents[n]] = [a + b for a, b in zip(sums[parents[n]], sums[n])]
    rows = [(n, p, list(parents.values()).count(n), 1, n) for n, p in parents.items()]
    got = subtree_sums(spark.createDataFrame(rows, "node long, parent long, children long, size long, value long"), ["size", "value"])
    assert {r.node: [r.size, r.value] for r in got.collect()} == sums


def test_trie_of_odd_conversations(spark):
    # Made-up turns with nulls, repeats and columns of clashing names.
    hi, hello = ("user", "Hi."), ("assistant", "Hello.")
    told = {4: [hi, hello, hi], 2: [hi, hello], 7: [hi, (None, None)], 9: [("", ""), hi], 5: [(None, None), hi], 6: [hi, hello]}
    rows = [(c, i or None, *turn, 0, 0) for c, turns in told.items() for i, turn in enumerate(turns)] + [(None, 1, "user", "x", 0, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, part int")
    trie = conversation_trie(turns.repartition(3), spark.createDataFrame([(1,), (2,)], "conv_id long"))
    nodes = {tuple(r) for r in trie.nodes.collect()}
    assert nodes == {(1, 0, None, 7, 2, 3, 3 * 3 + 2 * 6 + 3), (2, 1, 1, 4, 2, 2, 3 * 3 + 2 * 6), (2, 2, 2, 3, 1, 1, 12), (4, 3, 2, 1, 0, 1, 0),
                     (7, 2, 2, 1, 0, 1, 0), (5, 1, 1, 2, 1, 1, 3), (5, 2, 5, 2, 0, 1, 3)}
    assert {tuple(r) for r in trie.ends.collect()} == {(1, 1, 0), (2, 2, 2), (6, 2, 2), (4, 4, 3), (7, 7, 2), (5, 5, 2), (9, 5, 2)}
    assert conversation_trie(turns.limit(0)).nodes.count() == 0


def test_digests_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(k, n, "é" * (n % 3)) for k in range(5) for n in range(9 * k)]
        got = joined_sha256(spark.createDataFrame(rows, "k long, n long, v string").repartition(3), ["k"], ["n"], "v", ", ").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.k: r.sha256 for r in got} == {k: hashlib.sha256(", ".join("é" * (n % 3) for n in range(9 * k)).encode()).hexdigest() for k in range(1, 5)}
