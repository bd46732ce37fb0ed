"""Batch readers for the three raw tables of the game back end.

* ``requests``  - one row per HTTP request the game API received.
* ``event_log`` - the ``events`` topic, with the columns Spark's Kafka source
  returns (key, value, topic, partition, offset, timestamp, timestampType).
* ``kv_dump``   - an export of the player-state key-value store.

Every reader takes the folder holding ``<name>.parquet`` and only projects
columns; filters and column pruning are left to Catalyst so they reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REQUESTS_SCHEMA = ("seq BIGINT, ts TIMESTAMP, method STRING, path STRING, body STRING, "
                   "headers MAP<STRING,STRING>")
EVENT_LOG_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                    "timestamp TIMESTAMP, timestampType INT")
KV_DUMP_SCHEMA = "key STRING, kind STRING, pos BIGINT, value STRING"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def read_kv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_dump")
