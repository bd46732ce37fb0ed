from collections import defaultdict

from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from gamelake.llm.sharding import write_shards
from gamelake.llm.storage import staged


def test_stages_decide_and_keep_columns(spark):
    """Made-up documents added to real ones: a copy, junk, benchmark text and a credential."""
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prose = max((r.text for r in docs.limit(50).collect()), key=len)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    added = [(9001, prose + " And one more."), (9002, "xq zj " * 300), (9003, None), (9004, f"{prose[:200]} {item} end"),
             (9005, f"{prose[300:600]} password = 'hunter2x' end")]
    extra = spark.createDataFrame([(*r, None, "made-up", 0) for r in added], docs.schema)
    docs = start = docs.union(extra)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, folder), "stage")
        if name != "sequence packing":
            assert docs.schema == start.schema
            kept[name] = {r.doc_id: r for r in docs.collect()}
    known, single, clean, masked = kept.values()
    assert not {9002, 9003} & set(known) and {9001, 9004, 9005} <= set(known)
    assert len(known) >= start.count() - 4 and known[9004].lang
    assert 9001 not in single and len(single) < len(known)
    assert item not in clean[9004].text and clean[9004].text.endswith(" end") and clean[9004].n_chars == len(clean[9004].text)
    assert "hunter2x" not in masked[9005].text and "<secret>" in masked[9005].text
    assert set(masked) == set(single)
    filled = defaultdict(int)
    for r in docs.collect():
        filled[r.sequence_id] += r.length
        assert len(r.ids) == r.length
    assert {r.doc_id for r in docs.collect()} == set(masked) and max(filled.values()) <= 4096


def test_run_on_rows_with_nulls_and_repeats(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0


def test_no_column_or_document_is_lost(spark, tmp_path):
    """Made-up documents without languages, with columns named as the stages name theirs."""
    texts = ["The first text says little about trees.", "Another one speaks of rivers, and of ships on them.", None, ""]
    rows = [(i, t, None, "own", 5, ["a"], 6, "x", 7, (8,), True) for i, t in enumerate(texts)]
    schema = ("doc_id long, text string, lang string, score string, n_words int, items array<string>, _id int, _hash string, "
              "group_id int, header struct<`content-type`: int>, rejected boolean")
    docs = start = spark.createDataFrame(rows, schema)
    spark.createDataFrame([("1", "No such words anywhere at all here.")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labelled = start.withColumn("lang", F.lit("en"))
    assert corpus_pipeline.keep_known_languages(spark, labelled, "").drop("lang").subtract(start.drop("lang")).isEmpty()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, str(tmp_path)), "stage")
        assert sorted(docs.collect()) == sorted(rows) and docs.schema == start.schema, name
        assert stage(spark, start.limit(0), str(tmp_path)).isEmpty()
    write_shards(docs, str(tmp_path / "shards"), 2)
    assert sorted(tuple(r)[:-1] for r in spark.read.parquet(str(tmp_path / "shards")).collect()) == sorted(rows)
