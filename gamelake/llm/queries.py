"""Ready-made runs of the corpus operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm.bpe import decode_texts, encode_texts
from gamelake.llm.decontamination import find_benchmark_text
from gamelake.llm.embedding_duplicates import linked_embeddings
from gamelake.llm.language import held_out, identify, train
from gamelake.llm.near_duplicates import near_duplicates
from gamelake.llm.packed_ids import read_packed_ids, write_packed_ids
from gamelake.llm.packing import pack_documents
from gamelake.llm.secrets import STRONG, find_secrets
from gamelake.llm.sharding import assign_shards
from gamelake.llm.storage import table
from gamelake.llm.suffix_duplicates import remove_repeats
from gamelake.llm.tokens import tokenizer_path
from gamelake.llm.warc import read_archives, write_archives
from gamelake.session import work_dir

END_ID = 1  # closes every document


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write the ids as packed bits and list what the files hold."""
    path = work_dir(spark, "packed-ids")
    write_packed_ids(table(spark, folder, "documents"), path, tokenizer_path(), END_ID)
    return read_packed_ids(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences of 4,096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path(), END_ID)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards of near-equal bytes, equal texts together."""
    placed = assign_shards(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Say how much of each document is benchmark text, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, folder, "benchmark"), text=None)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to ZIP-packaged WARC archives and list the records read back."""
    path = work_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path, with_payload=False).drop("url")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document: those of themselves and those linked by their parts."""
    found = find_secrets(table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", *map(count, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with models that a quarter of the documents is kept from."""
    docs = table(spark, folder, "documents")
    models = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document in a class with its near-copies."""
    found = near_duplicates(table(spark, folder, "documents"))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "class_id", "class_size", (F.col("kept") & (F.col("copy") == 1)).alias("kept")))


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link the near-equal embeddings of each label and keep one of every group."""
    return linked_embeddings(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document has."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")


def decoded_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again and give digests of both."""
    encoded = encode_texts(table(spark, folder, "documents"), tokenizer_path())
    return decode_texts(encoded, tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
