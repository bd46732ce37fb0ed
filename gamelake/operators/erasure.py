"""Which players a raw row names, so that a player can be erased from all tables.

Each function returns an array with the names a row may belong to (NULL among
them where it has none), and the text that would have to be read by a person
if it is no JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import json_values as jv
from gamelake.operators.kv_store import STATE_PREFIXES, split_keys


def _named_in(rows: DataFrame, text: Column, *others: Column) -> DataFrame:
    parsed = rows.withColumn("_text", text).withColumn("_doc", jv.parse_document(F.col("_text")))
    readable = jv.is_document(F.col("_doc"), F.col("_text")) & jv.starts_object(F.col("_text"))
    user = F.when(readable, jv.string_value(jv.field(F.col("_doc"), "user_name")))
    return parsed.select(*rows.columns, F.array(user, *others).alias("_names"), readable.alias("_readable"))


def named_in_requests(requests: DataFrame) -> DataFrame:
    """By the body's user_name or a path ``/user/<name>``."""
    path = F.when(F.col("path").startswith("/user/"), F.expr("substr(path, 7)"))
    return _named_in(requests, F.col("body"), path).withColumn("_readable", F.col("_readable") | F.col("body").isNull())


def named_in_events(log: DataFrame) -> DataFrame:
    """By the value's user_name or the record's key."""
    text = F.col("value").cast("string")
    named = _named_in(log, F.when(F.is_valid_utf8(text), text), F.col("key").cast("string"))
    return named.withColumn("_readable", F.coalesce("_readable", F.lit(False)) | F.col("value").isNull())


def named_in_store(kv: DataFrame) -> DataFrame:
    """By a player's own key or as a member of any set."""
    own = F.when(F.col("prefix").isin(*(p for p in STATE_PREFIXES if p != "guild")), F.col("name"))
    member = F.when(F.col("kind") == "set", F.col("value"))
    return split_keys(kv).select(*kv.columns, F.array(own, member).alias("_names"), F.lit(True).alias("_readable"))


SOURCES = {"requests": named_in_requests, "event_log": named_in_events, "kv_dump": named_in_store, "store_export": named_in_store}
