"""Near-equal embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned on a sample turn vectors, taken from the sample's centre, into
binary codes of balanced bits.  A code is cut into parts with a table each;
vectors of a label that agree in some part are compared by their original values.

How wide the parts are and how many tables there are follows from the sample:
it tells which share of pairs at the lowest similarity of interest agree in some
part, and how many pairs must be compared for that.  The cheapest choice that
finds ``RECALL`` of such pairs is taken.  So codes also tell apart vectors that
all point roughly the same way, and parts get wider as tables grow.

Equal vectors are one node.  Large buckets are cut into blocks of bounded size,
of which two are compared at a time.  A task gets its buckets sorted, many small
ones in a batch.  It returns a row per vector, with the number of links and one
edge towards its group, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.graph import components
from gamelake.llm.storage import staged

SIMILARITY = 0.98
RECALL = 0.99     # of pairs that are only just similar enough
BITS = 512        # of a code, at most
AXES = 128        # main axes of the sample that a rotation turns
WIDTHS = range(4, 29)  # bits of a part
SAMPLE = 10_000   # vectors the codes are learned on, about
CARRIED = 100     # comparisons that take as long as one more row in a table
BLOCK = 1_000     # vectors of a bucket compared with as many others at once
BUCKET = ["label", "size", "part", "value", "low", "high"]  # rows compared with each other are equal in these


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Coder(NamedTuple):
    """Turns unit vectors into parts of ``width`` bits: the sides of the planes through ``centre``."""
    centre: np.ndarray
    planes: np.ndarray
    width: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.centre) @ self.planes > 0
        return bits.reshape(len(vectors), -1, self.width) @ (1 << np.arange(self.width))


def learn_planes(sample: np.ndarray, seed: int = 0, rounds: int = 50) -> np.ndarray:
    """``BITS`` directions whose signs are the codes of centred vectors.

    Alternates the nearest codes with the best rotation towards them, from
    several starts, as each gives only as many bits as the sample has main axes.
    """
    rng = np.random.default_rng(seed)
    _, scale, axes = np.linalg.svd(np.linalg.qr(sample, mode="r"), full_matrices=False)
    axes = axes[:min(AXES, int((scale > 1e-9 * scale.max(initial=0)).sum()))].T
    flat, planes = sample @ axes, []
    for _ in range(-(-BITS // axes.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
            rotation = (u @ v).T
        planes.append(axes @ rotation)
    return np.concatenate(planes, axis=1)[:, :BITS]


def _partners(vectors: np.ndarray, similarity: float, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector another one at just ``similarity``, moved the way vectors of the sample differ."""
    away = vectors[rng.permutation(len(vectors))] - vectors[rng.permutation(len(vectors))]
    away += 1e-6 * rng.normal(size=vectors.shape)
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    return similarity * vectors + np.sqrt(max(0.0, 1 - similarity ** 2)) * away


def learn_coder(sample: np.ndarray, labels: np.ndarray, count: int, similarity: float = SIMILARITY) -> Coder:
    """The cheapest codes for ``count`` vectors like those of the sample (unit vectors with labels as numbers).

    A sample of few vectors is filled up with random ones, for the codes only.
    """
    size = sample.shape[1]
    rng = np.random.default_rng(size)
    if len(sample) < 2 * size:
        sample = np.concatenate([sample, units(rng.normal(size=(2 * size, size)))])
        labels = np.concatenate([labels, np.zeros(2 * size, np.int64)])
    centre = sample.mean(0)
    planes = learn_planes(sample - centre, size)
    again = np.tile(sample, (-(-1000 // len(sample)), 1))
    code = (sample - centre) @ planes > 0
    agree = ((again - centre) @ planes > 0) == ((_partners(again, similarity, rng) - centre) @ planes > 0)
    pairs = len(sample) * (len(sample) - 1)
    same_label = (lambda n: (n * (n - 1)).sum() / pairs)(np.unique(labels, return_counts=True)[1])
    best = None
    for width in WIDTHS:
        found, compared = np.zeros(len(agree), bool), 0.0
        for table in range(BITS // width):
            part = slice(table * width, (table + 1) * width)
            found |= agree[:, part].all(1)
            full = np.unique((labels << width) + code[:, part] @ (1 << np.arange(width)), return_counts=True)[1]
            compared += max((full * (full - 1)).sum() / pairs, same_label / 2 ** width)
            if found.mean() >= RECALL:
                break
        cost = (found.mean() < RECALL, (table + 1) * CARRIED * count + compared * count ** 2 / 2)
        if best is None or cost < best[0]:
            best = cost, width, table + 1
    _, width, tables = best
    return Coder(centre, planes[:, :width * tables], width)


def _groups(link: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric link matrix reaches."""
    label = np.arange(len(link))
    while True:
        near = np.minimum(label, np.where(link, label[None, :], len(link)).min(1, initial=len(link)))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _links(vectors: np.ndarray, own: np.ndarray, across: bool, code: np.ndarray, similarity: float) -> np.ndarray:
    """Which vectors of a bucket link within their block or, if ``across``, with those of the other block.

    Pairs that agree in some part of ``code`` are left out: earlier tables have them.
    """
    vectors = units(vectors)
    link = vectors @ vectors.T >= similarity
    np.fill_diagonal(link, False)
    if across:
        link &= own[:, None] != own[None, :]
    one, other = np.nonzero(link)
    for part in code.T if len(one) else ():
        known = part[one] == part[other]
        link[one[known], other[known]] = False
        one, other = one[~known], other[~known]
    return link


def _compare(rows: pa.Table, starts: np.ndarray, similarity: float) -> pa.RecordBatch:
    """Links of many buckets, each from one of ``starts`` to the next."""
    column = {name: rows[name].to_numpy() for name in ("part", "own", "low", "high", "copies")}
    vectors, codes = rows["embedding"].combine_chunks(), rows["code"].combine_chunks()
    value, value_at = vectors.flatten().to_numpy(), np.append(0, np.cumsum(np.asarray(vectors.value_lengths())))
    bits, bits_at = codes.flatten().to_numpy(), np.append(0, np.cumsum(np.asarray(codes.value_lengths())))
    nodes, links, towards = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in pairwise([*starts.tolist(), len(rows)]):
        if b - a == 1:
            continue
        code = bits[bits_at[a]:bits_at[b]].reshape(b - a, -1)[:, :column["part"][a]]
        link = _links(value[value_at[a]:value_at[b]].reshape(b - a, -1), column["own"][a:b],
                      column["low"][a] != column["high"][a], code, similarity)
        linked = np.flatnonzero(link.any(1))
        if len(linked):
            nodes.append(a + linked)
            links.append(link[linked] @ column["copies"][a:b])
            towards.append(a + _groups(link)[linked])
    node = rows["node"].combine_chunks()
    return pa.RecordBatch.from_pydict({"node": node.take(pa.array(np.concatenate(nodes))), "links": pa.array(np.concatenate(links)),
                                       "towards": node.take(pa.array(np.concatenate(towards)))})


def compare_buckets(batches: Iterator[pa.RecordBatch], similarity: float = SIMILARITY) -> Iterator[pa.RecordBatch]:
    """Links of buckets whose rows follow each other; a bucket may go on in the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        new = np.arange(len(rows)) == 0
        for name in BUCKET:
            column = rows[name].combine_chunks()
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if len(starts) > 1:
            yield _compare(rows[:starts[-1]], starts[:-1], similarity)
        held = rows[starts[-1]:] if len(starts) else None
    if held is not None:
        yield _compare(held, np.zeros(1, np.int64), similarity)


def linked_embeddings(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of (vec_id, embedding, label): n_links (other vectors of the label
    with a cosine of at least ``similarity``), component_id (the smallest vec_id
    reachable by links, its own included) and kept (whether that is its own).

    A vector that is null, empty, zero or holds null or non-finite values, or
    whose label is null, links with nothing; nor do vectors of different sizes
    link.  Repeated rows are vectors of their own.  Other columns are not
    looked at.
    """
    good = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    node = F.concat(F.hex(F.xxhash64("label", "embedding")), F.hex(F.xxhash64("embedding", "label")))
    rows = (rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
            .withColumn("node", F.when(F.coalesce(good, F.lit(False)), node)))
    nodes = staged(rows.where("node is not null").groupBy("node").agg(
        F.first("label").cast("string").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "vectors")
    count = nodes.count()
    chance = min(1.0, SAMPLE / max(1, count))
    sample = (nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < chance * (1 << 20))
              .select("embedding", F.size("embedding").alias("size"), "label").toPandas())
    coders = {size: learn_coder(units(np.stack(rows["embedding"])), pd.factorize(rows["label"])[0].astype(np.int64),
                                round(count * len(rows) / len(sample)), similarity) for size, rows in sample.groupby("size")}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("embedding"))
            sizes, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
            starts, parts = np.cumsum(sizes) - sizes, [None] * len(sizes)
            for size in set(sizes.tolist()):
                if size not in coders:  # too rare for the sample
                    coders[size] = learn_coder(np.zeros((0, size)), np.zeros(0, np.int64), SAMPLE, similarity)
                own = np.flatnonzero(sizes == size)
                for row, code in zip(own, coders[size].parts(units(flat[starts[own][:, None] + np.arange(size)]))):
                    parts[row] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int32()))], [*batch.schema.names, "code"])

    coded = nodes.mapInArrow(encode, "node string, label string, embedding array<double>, copies long, code array<int>")
    tables = coded.select("*", F.size("embedding").alias("size"), F.posexplode("code").alias("part", "value"))
    tables = staged(tables, "tables")
    keys = BUCKET[:4]
    large = staged(tables.groupBy(keys).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "buckets")
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1))
    dealt = (tables.join(large, keys, "left").withColumn("own", F.pmod(F.xxhash64("node"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("n", "other"))
    found = staged(dealt.repartition(*BUCKET).sortWithinPartitions(*BUCKET).mapInArrow(
        lambda batches: compare_buckets(batches, similarity), "node string, links long, towards string"), "links")
    classes = components(found.select(F.col("node").alias("a"), F.col("towards").alias("b"))).toDF("node", "component")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.select("node", "copies").join(links, "node", "left").join(classes, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    placed = rows.select("vec_id", "node").join(known, "node", "left")
    heads = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("head"))
    placed = placed.join(heads, "component", "left").withColumn("component_id", F.coalesce("head", "vec_id"))
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                         F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
