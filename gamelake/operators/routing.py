"""Split the mixed event topic into typed tables.

Every record of the topic ends in exactly one place:

* a typed family table (``sword_events``, ``guild_events``, ``money_events``)
  when its ``event_type`` is one the family takes, compared exactly;
* ``unrouted`` when it is a readable event of any other type (``default``
  events, misspelt or padded types);
* ``corrupt`` when it cannot be read as an event at all, with the first
  failing check as the reason.  Corrupt records never stop the job.

A record is identified by (topic, partition, offset); re-exported copies of a
record are identical rows and count once.  The value is parsed once per row
into a VARIANT; typed columns are read from it with exact, case-sensitive keys:
a missing, null or non-string value is NULL, and ``amount`` is NULL unless it
is a JSON integer (no fraction, no exponent) inside the 32-bit range.

An event family is data (name, predicate, fields), so one code path serves
the built-in families, caller-defined ones, batch replays and streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions import json_values as jv

POSITION = ["topic", "partition", "offset"]

# Header and event keys every typed table carries: (JSON key, column name).
COMMON_FIELDS = [
    ("Accept", "Accept"),
    ("Host", "Host"),
    ("User-Agent", "user_agent"),
    ("event_type", "event_type"),
    ("user_name", "user_name"),
]

CORRUPT_REASONS = ("null_value", "not_utf8", "not_json", "not_object", "no_event_type")


@dataclass(frozen=True)
class EventFamily:
    """A typed table fed from the topic.

    ``event_types``: exact event_type strings the family takes, or
    ``predicate``: a boolean Column over the record (the raw JSON text is the
    column ``json_text``, the parsed document ``json_doc``).  ``fields``: the
    family's own columns besides :data:`COMMON_FIELDS`, as a StructType whose
    field names are the JSON keys.
    """

    name: str
    fields: T.StructType
    event_types: tuple[str, ...] = ()
    predicate: Column | None = dc_field(default=None, compare=False)

    def matches(self) -> Column:
        if self.predicate is not None:
            return F.coalesce(self.predicate, F.lit(False))
        return F.col("event_type").isin(*self.event_types)

    def column_names(self) -> list[str]:
        return [name for _, name in COMMON_FIELDS] + [f.name for f in self.fields]


SWORD = EventFamily("sword_events", T.StructType([T.StructField("sword_name", T.StringType())]),
                    ("purchase_sword",))
GUILD = EventFamily("guild_events", T.StructType([T.StructField("guild_name", T.StringType())]),
                    ("join_guild", "leave_guild"))
MONEY = EventFamily("money_events", T.StructType([T.StructField("amount", T.IntegerType())]),
                    ("earn_money", "spend_money"))
MONEY_64 = EventFamily("money_events", T.StructType([T.StructField("amount", T.LongType())]), MONEY.event_types)
BUILTIN_FAMILIES = (SWORD, GUILD, MONEY)

# Columns of the combined routed output (every family's columns, NULL where a
# family lacks one).
ROUTED_COLUMNS = (POSITION + [name for _, name in COMMON_FIELDS]
                  + ["sword_name", "guild_name", "amount"])


def typed_value(doc: Column, key: str, data_type: T.DataType) -> Column:
    """Top-level ``key`` of the parsed document, read strictly as ``data_type``."""
    value = jv.field(doc, key)
    kind = jv.json_type(value)
    if isinstance(data_type, T.StringType):
        return jv.string_value(value)
    if isinstance(data_type, T.IntegerType):
        return jv.strict_int32(value)
    if isinstance(data_type, T.LongType):
        return F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    if isinstance(data_type, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"),
                      F.try_variant_get(value, "$", data_type.simpleString()))
    return F.try_variant_get(value, "$", data_type.simpleString())


def parse_records(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every log row (copies included) with its text, parsed document,
    corrupt reason (NULL when readable) and event_type.

    Columns: topic, partition, offset, timestamp, ``keep``..., json_text,
    json_doc (VARIANT), reason, event_type.
    """
    text = F.col("value").cast("string")
    staged = log.select(
        *POSITION, "timestamp", *keep,
        F.col("value").isNull().alias("_null"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8"),
        text.alias("json_text"),
    ).withColumn("json_doc", F.when(F.col("_utf8"), jv.parse_document(F.col("json_text"))))
    doc = F.col("json_doc")
    event_type = jv.field(doc, "event_type")
    reason = (F.when(F.col("_null"), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("not_utf8"))
              .when(~jv.is_document(doc, F.col("json_text")), F.lit("not_json"))
              .when(~jv.starts_object(F.col("json_text")), F.lit("not_object"))
              .when(jv.json_type(event_type).isNull() | (jv.json_type(event_type) != "STRING"),
                    F.lit("no_event_type")))
    return staged.select(
        *POSITION, "timestamp", *keep, "json_text", "json_doc",
        jv.staged(reason).alias("reason"),
        jv.staged(jv.string_value(event_type)).alias("event_type"),
    )


def route_records(log: DataFrame, families: tuple[EventFamily, ...] = BUILTIN_FAMILIES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Every log row (copies included) with ``outcome``: a family name,
    ``unrouted`` or ``corrupt``, and the typed columns of all families.

    Families are tried in order; the first that matches wins.
    """
    parsed = parse_records(log, keep)
    outcome = F.when(F.col("reason").isNotNull(), F.lit("corrupt"))
    for family in families:
        outcome = outcome.when(family.matches(), F.lit(family.name))
    outcome = outcome.otherwise(F.lit("unrouted"))

    doc = F.col("json_doc")
    typed: dict[str, Column] = {}
    for key, name in COMMON_FIELDS:
        typed[name] = (F.col("event_type") if key == "event_type"
                       else jv.staged(typed_value(doc, key, T.StringType())))
    for family in families:
        for f in family.fields:
            if f.name not in typed:
                typed[f.name] = jv.staged(F.when(F.col("outcome") == family.name,
                                                 typed_value(doc, f.name, f.dataType)).cast(f.dataType))
    return (parsed.withColumn("outcome", jv.staged(outcome))
            .select(*POSITION, "timestamp", *keep, "outcome", "reason",
                    *[col.alias(name) for name, col in typed.items()]))


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical, and so is everything derived from
    them, so a plain ``distinct`` (a hash aggregate keyed on the whole narrow
    row) replaces ``dropDuplicates`` on the position, which would plan a
    sort-based ``first`` over the string columns."""
    return rows.distinct()


def extract_family(log: DataFrame, family: EventFamily,
                   families: tuple[EventFamily, ...] = BUILTIN_FAMILIES) -> DataFrame:
    """The typed table of ``family``: position plus the family's columns, one
    row per distinct record.  The filter runs before the de-duplication, so
    only this family's narrow rows are shuffled."""
    if family not in families:
        families = (*families, family)
    routed = route_records(log, families)
    return distinct_records(routed.filter(F.col("outcome") == family.name)
                            .select(*POSITION, *family.column_names()))


def extract_sword(log: DataFrame) -> DataFrame:
    return extract_family(log, SWORD)


def extract_guild(log: DataFrame) -> DataFrame:
    return extract_family(log, GUILD)


def extract_money(log: DataFrame) -> DataFrame:
    return extract_family(log, MONEY)


def extract_custom_family(log: DataFrame, family: EventFamily) -> DataFrame:
    """A caller-defined family routed on its own, independent of the built-in
    families: readable records where its predicate holds."""
    parsed = parse_records(log).filter(F.col("reason").isNull())
    doc = F.col("json_doc")
    cols = [typed_value(doc, key, T.StringType()).alias(name) if key != "event_type"
            else F.col("event_type") for key, name in COMMON_FIELDS]
    cols += [typed_value(doc, f.name, f.dataType).cast(f.dataType).alias(f.name) for f in family.fields]
    return distinct_records(parsed.filter(family.matches()).select(*POSITION, *cols))


def routed_families(log: DataFrame, families: tuple[EventFamily, ...] = BUILTIN_FAMILIES) -> DataFrame:
    """All routed records of all families in one table, tagged ``family``."""
    routed = route_records(log, families)
    names = [f.name for f in families]
    return distinct_records(routed.filter(F.col("outcome").isin(*names))
                            .select(F.col("outcome").alias("family"), *ROUTED_COLUMNS))


def corrupt_records(log: DataFrame, with_value: bool = False) -> DataFrame:
    """Records that cannot be read as events: position, timestamp, reason
    (and the raw ``value`` bytes when ``with_value``)."""
    keep = ("value",) if with_value else ()
    parsed = parse_records(log, keep).filter(F.col("reason").isNotNull())
    return distinct_records(parsed.select(*POSITION, "timestamp", "reason", *keep))


def unrouted_records(log: DataFrame, families: tuple[EventFamily, ...] = BUILTIN_FAMILIES) -> DataFrame:
    """Readable events whose type no family takes: position and event_type."""
    routed = route_records(log, families)
    return distinct_records(routed.filter(F.col("outcome") == "unrouted")
                            .select(*POSITION, "event_type"))


def routing_reconciliation(log: DataFrame, families: tuple[EventFamily, ...] = BUILTIN_FAMILIES) -> DataFrame:
    """Per (topic, partition): distinct records and how many went to each
    family, unrouted and corrupt.  The counts add up to ``records``."""
    routed = distinct_records(route_records(log, families).select(*POSITION, "outcome"))
    counts = [F.count(F.when(F.col("outcome") == f.name, 1)).alias(f.name.split("_")[0])
              for f in families]
    return (routed.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), *counts,
                 F.count(F.when(F.col("outcome") == "unrouted", 1)).alias("unrouted"),
                 F.count(F.when(F.col("outcome") == "corrupt", 1)).alias("corrupt")))


def event_type_counts(log: DataFrame) -> DataFrame:
    """Readable records per event_type string as written, with distinct users."""
    parsed = parse_records(log).filter(F.col("reason").isNull())
    events = distinct_records(parsed.select(
        *POSITION, "event_type",
        jv.string_value(jv.field(F.col("json_doc"), "user_name")).alias("user_name")))
    return (events.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("user_name").alias("users")))


def first_rows(table: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest (topic, partition, offset).

    Strings in Spark compare by UTF-8 bytes, so topic order is byte order.
    Planned as a top-k (TakeOrderedAndProject), not a full sort.
    """
    return table.orderBy(*POSITION).limit(n)
