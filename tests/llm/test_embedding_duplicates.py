import time

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir

from gamelake.llm import embedding_duplicates
from gamelake.llm.embedding_duplicates import compare_buckets, learn_coder, learn_planes, linked_embeddings, units


def brute(rows):
    """Links, smallest reachable id: all pairs in double precision."""
    good = [v is not None and lab is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, lab in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if g else None for (_, v, _), g in zip(rows, good)]
    links = [[j for j in range(len(rows)) if i != j and good[i] and good[j] and rows[i][2] == rows[j][2]
              and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98] for i in range(len(rows))]
    label = [r[0] for r in rows]
    changed = True
    while changed:
        new = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
        changed, label = new != label, new
    return [(r[0], len(near), c) for r, near, c in zip(rows, links, label)]


@pytest.mark.parametrize("block", [1000, 7])
def test_same_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    near = np.concatenate([base[i] + 0.03 * rng.normal(size=(n, 16)) for i, n in enumerate([40, 9, 5, 3, 2, 2])])
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([base, near, near[:12]])]
    rows = [(i, v, i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, vectors[0][:8], vectors[0]]
    rows += [(1000 + i, v, 0 if i < 7 else None) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    got = linked_embeddings(table.repartition(3)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("count", [0, 1, 5, 130])
def test_codes_are_learned_on_small_samples(count):
    sample = np.random.default_rng(2).normal(size=(count, 16))
    coder = learn_coder(units(sample) if count else sample, np.zeros(count, np.int64), count)
    learned = coder.planes[:, :min(16, coder.planes.shape[1])]
    assert np.allclose(learned.T @ learned, np.eye(learned.shape[1]))
    assert coder.parts(np.eye(16)).max() < 2 ** coder.width


def test_planes_are_balanced():
    rng = np.random.default_rng(4)
    sample = units(3 * rng.normal(size=64) + rng.normal(size=(5000, 64)))
    share = ((sample - sample.mean(0)) @ learn_planes(sample - sample.mean(0)) > 0).mean(0)
    assert (abs(share - 0.5) < 0.1).all()


@pytest.mark.parametrize("mean_cosine", [0.0, 0.5, 0.7])
def test_few_comparisons_find_most_pairs_wherever_vectors_point(mean_cosine):
    """20,000 made-up vectors with a common direction, a tenth of them with a neighbour at the lowest similarity."""
    rng = np.random.default_rng(3)
    vectors = units(np.sqrt(mean_cosine) * units(rng.normal(size=(1, 256))) + np.sqrt(1 - mean_cosine) * units(rng.normal(size=(20_000, 256))))
    away = rng.normal(size=(2000, 256))
    away -= (away * vectors[:2000]).sum(1, keepdims=True) * vectors[:2000]
    near = 0.98 * vectors[:2000] + np.sqrt(1 - 0.98 ** 2) * units(away)
    coder = learn_coder(vectors[::2], np.zeros(10_000, np.int64), len(vectors))
    code = coder.parts(vectors)
    sizes = [np.unique(part, return_counts=True)[1] for part in code.T]
    assert sum((n * (n - 1)).sum() for n in sizes) < 0.05 * len(vectors) ** 2
    assert (code[:2000] == coder.parts(near)).any(1).mean() >= 0.95


def test_vectors_all_near_each_other_share_parts():
    rng = np.random.default_rng(3)
    near = units(rng.normal(size=200) + 0.05 * rng.normal(size=(300, 200)))
    code = learn_coder(near, np.zeros(300, np.int64), 300).parts(near)
    assert (code[:, None] == code[None]).any(2).mean() > 0.99


def test_small_buckets_cost_little_and_may_cross_batches():
    """20,000 made-up buckets of three vectors; in every other one the last two link."""
    n = 20_000
    vectors = np.tile([[1.0, 0, 0], [0, 1, 0], [0, 0, 1]], (n, 1))
    vectors[2::6] = [0, 1, 0.01]
    same = pa.array(np.zeros(3 * n, np.int64))
    rows = pa.RecordBatch.from_pydict({
        "label": pa.array(["a"] * 3 * n), "size": same, "part": same, "value": pa.array(np.arange(3 * n) // 3), "low": same, "high": same, "own": same,
        "node": pa.array([str(i) for i in range(3 * n)]), "copies": pa.array(np.tile([1, 1, 2], n)),
        "embedding": pa.array(vectors.tolist()), "code": pa.array([[i // 3] for i in range(3 * n)], pa.list_(pa.int32()))})
    began = time.process_time()
    found = pa.Table.from_batches(compare_buckets(rows.slice(i, 1000) for i in range(0, 3 * n, 1000))).to_pylist()
    assert time.process_time() - began < 15  # a data frame for each takes half a minute
    assert [(int(r["node"]), r["links"], int(r["towards"])) for r in found] == [
        row for i in range(0, 3 * n, 6) for row in ((i + 1, 2, i + 1), (i + 2, 1, i + 1))]


def test_recall_on_a_table(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    want = brute([tuple(r) for r in table.select("vec_id", "embedding", "label").orderBy("vec_id").collect()])
    got = {r.vec_id: r.n_links for r in linked_embeddings(table).collect()}
    assert all(got[i] <= n for i, n, _ in want) and sum(got.values()) >= 0.95 * sum(n for _, n, _ in want)


def test_empty_table(spark):
    assert linked_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
