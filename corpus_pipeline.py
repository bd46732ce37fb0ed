"""From raw documents to packed training sequences, in five stages.

Every stage works on all that the one before it kept.  Documents carry their
columns, whatever their names, to the last stage; empty tables stay empty.  ``run`` writes each
stage's result to the shared work folder and reads it back, so a failure never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm.decontamination import find_benchmark_text
from gamelake.llm.language import identify, train
from gamelake.llm.near_duplicates import drop_near_copies
from gamelake.llm.packing import pack_documents
from gamelake.llm.queries import END_ID
from gamelake.llm.secrets import redact_secrets
from gamelake.llm.storage import packed, staged, table, unpacked
from gamelake.llm.tokens import tokenizer_path


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no language model explains; name the language where none is given.

    Null texts and those without a letter go too.  Where no document names a
    language there is nothing to learn from, and all stay.
    """
    models = train(docs)
    if not models.names:
        return docs
    found = identify(packed(docs, "text", "lang"), models).where("not rejected")
    return unpacked(found, docs.columns, lang=F.coalesce("lang", "lang_pred"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-copies, and one of repeated rows."""
    return drop_near_copies(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; null texts stay null."""
    found = find_benchmark_text(packed(docs, "text"), table(spark, folder, "benchmark"), text="cut")
    return _measured(unpacked(found, docs.columns), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts; null texts stay null."""
    return _measured(redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents, as token ids, in training sequences of 4,096 tokens; a null text is an empty one."""
    return pack_documents(docs, tokenizer_path(), END_ID, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark decontamination", cut_benchmark_text),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
