import hashlib

from conftest import data_dir

from gamelake.llm import queries

FOLDER = data_dir("sf0.001")


def test_secrets_are_counted_and_listed(spark):
    folder = data_dir("sf0.01")
    rows = queries.document_secrets(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 0
    for r in rows:
        spans = [s for s in r.spans.split(",") if s]
        strong = [s for s in spans if s.split(":")[0] in ("assign", "access", "hex")]
        assert [sum(s.startswith(k) for s in strong) for k in ("assign", "access", "hex")] == [r.n_assign, r.n_access, r.n_hex]
        assert r.base_sha256 == hashlib.sha256(",".join(strong).encode()).hexdigest()


def test_a_row_per_document(spark):
    size = spark.read.parquet(f"{FOLDER}/documents.parquet").count()
    for query in (queries.document_languages, queries.benchmark_overlap, queries.near_copies, queries.balanced_shards):
        found = query(spark, FOLDER)
        assert found.count() == found.select("doc_id").distinct().count() == size
    assert queries.packed_sequences(spark, FOLDER).select("doc_id").distinct().count() == size
