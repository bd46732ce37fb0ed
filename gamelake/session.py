"""Session settings the library relies on.

JSON bodies and event values are parsed into Spark VARIANT values.  A JSON
object that repeats a key must keep the key's last value (what the game
server's JSON decoder does), which Spark only does with
``spark.sql.variant.allowDuplicateKeys`` switched on.  Header maps are
rebuilt with canonical names, where two names may coincide; the later one is
kept (``spark.sql.mapKeyDedupPolicy=LAST_WIN``).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Last-key-wins for JSON objects, and for maps built with repeated keys (two
# request headers whose names differ only in case).
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true",
                 "spark.sql.mapKeyDedupPolicy": "LAST_WIN"}


def apply_json_settings(spark: SparkSession) -> None:
    """Switch on last-key-wins JSON parsing for this session (idempotent)."""
    for key, value in JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def session_settings(shuffle_partitions: int | None = None, hive: bool = False,
                     extra: dict[str, str] | None = None) -> dict[str, str]:
    """What :func:`build_session` sets; ``extra`` has the last word."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # JVM case mapping for upper/lower (header names are ASCII); the ICU
        # path spends a long one-time class initialisation per executor.
        "spark.sql.icu.caseMappings.enabled": "false",
        # Streaming state (de-duplication keys, per-player state) on local
        # disk in RocksDB instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        **JSON_SETTINGS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if hive:
        conf["spark.sql.catalogImplementation"] = "hive"
    return conf | (extra or {})


def build_session(app_name: str = "gamelake", master: str | None = None,
                  shuffle_partitions: int | None = None, hive: bool = False,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the JSON settings.

    On a cluster pass ``master=None`` and let spark-submit decide; the
    shuffle partition count then comes from AQE coalescing unless given.
    ``hive`` keeps registered tables in the Hive metastore that the cluster's
    ``hive-site.xml`` names, so that other sessions find them by name.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in session_settings(shuffle_partitions, hive, extra).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables and stream checkpoints.

    It lives under the shared checkpoint folder the cluster names
    (``spark.checkpoint.dir`` or the context's checkpoint directory).  Only
    when none is set and Spark runs in local mode, as in tests, is a private
    folder created and registered as the checkpoint directory; on a cluster a
    machine-local folder would not be shared, so the setting is required.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
        base = tempfile.mkdtemp(prefix="gamelake-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
