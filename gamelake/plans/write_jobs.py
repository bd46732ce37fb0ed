"""Batch jobs that write and publish tables.

Every write uses an explicit ``errorifexists`` save mode into folders of the
run's own output directory, so a job never replaces or deletes files it did
not create; a rerun writes a fresh directory and re-points the catalog.

``publish_typed_tables`` replays the topic once: the value of every record is
parsed a single time into a staging table (partitioned by outcome), which
cuts the lineage, and the three family tables and the corrupt-record
quarantine are then written from it with partition pruning, each registered
as an external Parquet table in the catalog.

``rebuild_player_state`` writes the accepted actions and the rejects from one
staged parse of the requests, derives the guild roster and the status table
from the written actions, and swaps the status table's location in a single
catalog statement so readers see either the old or the new table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gamelake.operators import erasure, kv_store, requests as rq, routing, sequence, state
from gamelake.session import apply_json_settings, work_dir
from gamelake.sources.tables import read_event_log, read_requests

STREAM_SINK_LOG = "_spark_metadata"


def _check_not_stream_sink(spark: SparkSession, path: str) -> None:
    """Refuse to write into a folder a streaming file sink owns."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(os.path.join(path, STREAM_SINK_LOG))
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        raise ValueError(f"{path} belongs to a streaming sink; write batch tables elsewhere")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the external Parquet table ``name`` at ``path`` in one catalog
    statement (dropping an external table leaves its files alone)."""
    quoted = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{quoted}'")


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the run and read it back."""
    path = work_dir(table.sparkSession, name)
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def write_assessed(spark: SparkSession, requests: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``actions`` and ``rejects`` from one parse of the requests, and read both back."""
    apply_json_settings(spark)
    staging = os.path.join(out_dir, "_assessed")
    (rq.split_requests(requests)
     .withColumn("verdict", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
     .write.mode("errorifexists").partitionBy("verdict").parquet(staging))
    assessed = spark.read.parquet(staging)
    for verdict, name, columns in (("accepted", "actions", rq.ACTION_COLUMNS), ("rejected", "rejects", rq.REJECT_COLUMNS)):
        assessed.filter(F.col("verdict") == verdict).select(*columns).write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return tuple(spark.read.parquet(os.path.join(out_dir, name)) for name in ("actions", "rejects"))


def extract_typed_table(log: DataFrame, family: routing.EventFamily) -> DataFrame:
    """Write the typed table of one event family and read it back."""
    return written(routing.extract_family(log, family).withColumnRenamed("user_agent", "User-Agent"), family.name).withColumnRenamed("User-Agent", "user_agent")


def _family_table(family: routing.EventFamily) -> list:
    """Written columns: position, then the published layout (Accept, Host,
    User-Agent, event_type, user_name and the family's own fields)."""
    cols = [F.col(c) for c in routing.POSITION]
    for key, name in routing.COMMON_FIELDS:
        cols.append(F.col(name).alias(key))
    cols += [F.col(f.name) for f in family.fields]
    return cols


def publish_typed_tables(spark: SparkSession, log: DataFrame, out_dir: str,
                         families: tuple[routing.EventFamily, ...] = routing.BUILTIN_FAMILIES,
                         show: bool = True) -> dict[str, str]:
    """Write and register one table per family plus ``corrupt_records``.
    Returns table name -> location.  Rerunning over the same input (into a
    new ``out_dir``) gives the same tables."""
    apply_json_settings(spark)
    staging = os.path.join(out_dir, "_staging")
    routed = routing.route_records(log, families, keep=("value",))
    keep_value = F.when(F.col("outcome") == "corrupt", F.col("value"))
    (routing.distinct_records(routed.select(*routing.ROUTED_COLUMNS, "timestamp", "reason",
                                            keep_value.alias("value"), "outcome"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(staging))
    staged = spark.read.parquet(staging)
    locations = {}
    for family in families:
        path = os.path.join(out_dir, family.name)
        _check_not_stream_sink(spark, path)
        table = staged.filter(F.col("outcome") == family.name).select(*_family_table(family))
        table.write.mode("errorifexists").parquet(path)
        register_table(spark, family.name, path)
        locations[family.name] = path
        if show:
            published = spark.table(family.name)
            published.printSchema()
            published.orderBy(*routing.POSITION).show(20, truncate=False)
    corrupt_path = os.path.join(out_dir, "corrupt_records")
    _check_not_stream_sink(spark, corrupt_path)
    (staged.filter(F.col("outcome") == "corrupt")
     .select(*routing.POSITION, "timestamp", "reason", "value")
     .write.mode("errorifexists").parquet(corrupt_path))
    register_table(spark, "corrupt_records", corrupt_path)
    locations["corrupt_records"] = corrupt_path
    return locations


def typed_tables_union(spark: SparkSession, locations: dict[str, str],
                       families: tuple[routing.EventFamily, ...] = routing.BUILTIN_FAMILIES) -> DataFrame:
    """The published family tables as one DataFrame tagged by family."""
    parts = []
    for family in families:
        t = spark.read.parquet(locations[family.name]).withColumnRenamed("User-Agent", "user_agent")
        for name, kind in (("sword_name", "string"), ("guild_name", "string"), ("amount", "int")):
            if name not in t.columns:
                t = t.withColumn(name, F.lit(None).cast(kind))
        parts.append(t.select(F.lit(family.name).alias("family"), *routing.ROUTED_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_extract_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic once and publish the typed tables; returns
    their rows tagged by family."""
    out_dir = work_dir(spark, "typed-tables")
    locations = publish_typed_tables(spark, read_event_log(spark, data_dir), out_dir)
    return typed_tables_union(spark, locations)


def rebuild_player_state(spark: SparkSession, requests: DataFrame, out_dir: str,
                         status_table: str = "player_status") -> DataFrame:
    """Write actions, rejects, roster and status tables; returns the status."""
    actions, _ = write_assessed(spark, requests, out_dir)
    state.guild_roster(actions).write.mode("errorifexists").parquet(os.path.join(out_dir, "guild_roster"))
    status_path = os.path.join(out_dir, "status")
    state.user_status(actions).write.mode("errorifexists").parquet(status_path)
    register_table(spark, status_table, status_path)
    return spark.read.parquet(status_path)


def player_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all player state from the request history and publish it."""
    return rebuild_player_state(spark, read_requests(spark, data_dir), work_dir(spark, "player-state"))


def publish_request_events(spark: SparkSession, requests: DataFrame, out_dir: str, *,
                           kafka_servers: str | None = None, topic: str = "events",
                           semantics: str = "intended", partitions: int = 1) -> DataFrame:
    """Append accepted requests to the event topic and quarantine refused
    ones, from a single parse: the assessed requests (event JSON already
    built for accepted ones) are staged once, then both outputs are written
    from the staged table.  Returns the published events."""
    from gamelake.operators import publish
    from gamelake.sources import event_topic

    apply_json_settings(spark)
    staging = os.path.join(out_dir, "_assessed")
    assessed = rq.assess_requests(requests, keep=("headers",))
    etype = publish.published_event_type(F.col("action"), semantics)
    value = publish.event_value(etype, F.col("user_name"), F.col("sword_name"), F.col("guild_name"),
                                F.col("amount"), F.col("headers"))
    accepted = F.col("reason").isNull() & (F.col("action") != "view_status")
    (assessed.select("seq", "ts", "method", "path", "reason",
                     F.when(accepted, etype).alias("event_type"), "user_name", "sword_name", "guild_name",
                     "amount", F.when(accepted, value).alias("value"),
                     F.when(accepted, "event").when(F.col("reason").isNotNull(), "reject")
                     .otherwise("none").alias("kind"))
     .distinct()
     .write.mode("errorifexists").partitionBy("kind").parquet(staging))
    staged = spark.read.parquet(staging)
    events = staged.filter(F.col("kind") == "event").select("ts", *publish.PUBLISHED_COLUMNS)
    records = publish.as_log_records(events, topic, partitions)
    event_topic.write_topic(records, kafka_servers=kafka_servers, topic=topic,
                            path=os.path.join(out_dir, "topic"))
    (staged.filter(F.col("kind") == "reject").select(*rq.REJECT_COLUMNS)
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "rejects")))
    return events.drop("ts")


def write_merged_store(spark: SparkSession, kv: DataFrame, requests: DataFrame, out_dir: str) -> dict[str, str]:
    """Apply accepted requests to the store export and write, in the store's
    key layout, ``upserts`` (every key of each changed player, replacing the
    player's old keys and roster memberships) and ``store`` (the whole new
    store, other services' keys unchanged), besides ``status``, the new state
    as a row per player."""
    apply_json_settings(spark)
    actions_path = os.path.join(out_dir, "_actions")
    rq.validated_actions(requests).write.mode("errorifexists").parquet(actions_path)
    return _write_store(kv, spark.read.parquet(actions_path), out_dir)


def _write_store(kv: DataFrame, actions: DataFrame, out_dir: str) -> dict[str, str]:
    spark = kv.sparkSession
    status = os.path.join(out_dir, "status")
    kv_store.merge_state(kv, actions, sequence.split_width(actions, "seq")).write.mode("errorifexists").parquet(status)
    merged = spark.read.parquet(status)
    changed = kv_store.changed_users(actions)
    upserts = os.path.join(out_dir, "upserts")
    kv_store.state_as_keys(merged.join(changed, "user_name", "left_semi")).write.mode("errorifexists").parquet(upserts)
    store = os.path.join(out_dir, "store")
    kv_store.upsert_store(kv, actions, merged).write.mode("errorifexists").parquet(store)
    return {"upserts": upserts, "store": store, "status": status}


def restore_store(spark: SparkSession, kv: DataFrame, log: DataFrame, out_dir: str) -> dict[str, str]:
    """Recover a lost store from its last dump and the event topic.

    Events apply in one order across all partitions: by timestamp, then
    position.  Writes what :func:`write_merged_store` does, and ``set_aside``:
    records that are no events, or lack a field that the state needs."""
    apply_json_settings(spark)
    staging = os.path.join(out_dir, "_records")
    routed = routing.route_records(log, (routing.SWORD, routing.GUILD, routing.MONEY_64), keep=("value",))
    lacking = F.col("user_name").isNull() | F.coalesce("sword_name", "guild_name", F.col("amount").cast("string")).isNull()
    aside = F.coalesce("reason", F.when((F.col("outcome") != "unrouted") & lacking, "missing_field"))
    order = ["timestamp", *routing.POSITION]
    # Ranges of the order lie in consecutive partitions, so the row id numbers all events in order.
    (routed.withColumn("reason", aside).filter("outcome != 'unrouted'")
     .select(*order, "reason", "event_type", "user_name", "sword_name", "guild_name", "amount", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
     .distinct().repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("seq", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(staging))
    records = spark.read.parquet(staging)
    set_aside = os.path.join(out_dir, "set_aside")
    records.filter("reason is not null").select(*routing.POSITION, "timestamp", "reason", "value").write.mode("errorifexists").parquet(set_aside)
    actions = records.filter("reason is null").select("seq", F.col("timestamp").alias("ts"), F.col("event_type").alias("action"),
                                                      "user_name", "sword_name", "guild_name", "amount")
    return _write_store(kv, actions, out_dir) | {"set_aside": set_aside}


def erase_players(spark: SparkSession, data_dir: str, out_dir: str, names: list[str]) -> DataFrame:
    """Write every raw table without the rows that name a listed player, and
    count in the same pass: source, user_name, removed, remaining.

    ``review/<table>`` lists the remaining rows whose text is no JSON object,
    as it may name a player in a way that only a person can see.  Each name is
    a counter of the pass, so hand over very long lists in parts."""
    apply_json_settings(spark)
    names = list(dict.fromkeys(names))
    report = []
    for source, find in erasure.SOURCES.items():
        named = find(spark.read.parquet(os.path.join(data_dir, f"{source}.parquet")))
        listed = F.exists("_names", lambda n: F.coalesce(n.isin(*names), F.lit(False)))
        counters = [F.count_if(F.coalesce(F.array_contains("_names", n), F.lit(False))).alias(f"removed_{i}") for i, n in enumerate(names)]
        counts = Observation(f"erased-{source}")
        path = os.path.join(out_dir, source)
        kept = named.withColumn("_listed", listed).observe(counts, F.count_if(~F.col("_listed")).alias("remaining"), *counters).filter("not _listed")
        kept.drop("_names", "_listed", "_readable").write.mode("errorifexists").parquet(path)
        if find is not erasure.named_in_store:
            (find(spark.read.parquet(path)).filter("not _readable").drop("_names", "_readable")
             .write.mode("errorifexists").parquet(os.path.join(out_dir, "review", source)))
        report += [(source, n, counts.get[f"removed_{i}"], counts.get["remaining"]) for i, n in enumerate(names)]
    return spark.createDataFrame(report, "source STRING, user_name STRING, removed BIGINT, remaining BIGINT")
