"""Credentials in documents, with their parts linked.

Some strings are secrets wherever they stand (``STRONG``).  Others only mean
something together: a login name, a 40-character key or a service address is
reported when the parts that complete it start within ``SCOPE`` characters.

Only DataFrame functions are used.  One pass over the texts takes all matches
with their lengths and the gaps before them; running sums turn these into
positions, and a range window over them is the interval join of the parts, so
no pair of matches is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.storage import packed, unpacked

SCOPE = 500
MASK = "<secret>"

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: pattern, and a string without which no match is possible.
STRONG = {"assign": (_ASSIGN, None), "access": (r"AKIA[A-Z0-9]{16,}", "AKIA"), "hex": (r"[0-9a-f]{24,}", None)}
WEAK = {
    "login": (r"""(?i)\b(?:user(?:name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", None),
    "key": (r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", None),
    "endpoint": (r"""[A-Za-z][A-Za-z0-9+.:-]{1,30}://[^\s"'<>]+""", "://"),
}
KINDS = {**STRONG, **WEAK}
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "key")


def _matches(kind: str) -> Column:
    """All matches of a kind in ``text``: their order, the gap before each, its length."""
    pattern, needle = KINDS[kind]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    if needle:
        found = F.when(F.contains("text", F.lit(needle)), found)
    gaps = F.split("text", pattern, -1)
    # A short assigned value is no secret, yet it uses up its text.
    whole = lambda m: F.length(F.regexp_extract(m, pattern, 2)) >= 6 if kind == "assign" else F.lit(True)
    rows = F.transform(F.arrays_zip(found.alias("match"), gaps.alias("gap")), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(m["gap"]).alias("gap"),
        F.length(m["match"]).alias("length"), whole(m["match"]).alias("whole")))
    none = F.array().cast("array<struct<kind:string,nth:int,gap:int,length:int,whole:boolean>>")
    return F.when(F.size(found) > 0, F.filter(rows, lambda r: r["length"].isNotNull())).otherwise(none)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with null text as empty, and ``text_hash``, which with doc_id tells them apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"text": text, "text_hash": F.xxhash64(text)})


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per different (doc_id, text): ``copies``, the number of such rows, and
    ``spans``, all secrets by start, then kind: (start, rank, kind, end), in
    code points.  A null text is an empty one; other columns are not looked at.
    """
    parts = keyed(docs.select("doc_id", "text")).select("doc_id", "text_hash", F.concat(*map(_matches, KINDS)).alias("parts"))
    key = ["doc_id", "text_hash"]
    parts = parts.groupBy(key).agg(F.first("parts").alias("parts"), F.count("*").alias("copies"))
    rows = parts.select(*key, "copies", F.inline_outer("parts"))
    so_far = Window.partitionBy(*key, "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    rows = rows.withColumns({"start": F.col("end") - F.col("length"), "kind": F.when(F.col("whole"), F.col("kind"))})
    near = Window.partitionBy(*key).orderBy("start").rangeBetween(-scope, scope)
    beside = lambda kinds: F.max(F.coalesce(F.col("kind").isin(*kinds), F.lit(False))).over(near)
    rows = rows.withColumns({"identified": beside(IDENTIFIERS), "secret": beside(SECRETS)})
    kind = F.col("kind")
    reported = (kind.isin(*STRONG) | (kind == "key") & F.col("identified") | (kind == "login") & F.col("secret")
                | (kind == "endpoint") & F.col("identified") & F.col("secret"))
    rank = F.array_position(F.lit(list(KINDS)), kind)
    span = F.when(reported, F.struct("start", rank.alias("rank"), "kind", "end"))
    return rows.groupBy(key).agg(F.first("copies").alias("copies"), F.array_sort(F.collect_list(span)).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = MASK, scope: int = SCOPE) -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``.

    Rows and columns stay as they are otherwise; null texts stay null.
    """
    found = (find_secrets(docs, scope).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")))
    text = F.coalesce(F.col("text"), F.lit(""))
    joined = packed(docs, "doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    # What lies between the secrets: from the furthest end so far to the next start.
    ends = lambda i: F.greatest(F.lit(0), F.array_max(F.transform(F.slice("_spans", 1, i), lambda s: s["end"])))
    between = F.transform("_spans", lambda s, i: F.when(s["start"] >= ends(i), F.concat(
        F.substring(F.col("text"), (ends(i) + 1).cast("int"), (s["start"] - ends(i)).cast("int")), F.lit(mask))).otherwise(""))
    rest = F.substring(F.col("text"), (ends(F.size("_spans")) + 1).cast("int"), F.length("text"))
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(between, ""), rest))
    return unpacked(joined, docs.columns, text=clean)
