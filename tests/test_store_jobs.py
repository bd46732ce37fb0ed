"""Restoring the store, its drift, recommendations and erasure, against brute-force versions."""

import json
import os
from collections import Counter, defaultdict

import pytest

import pyoracle
from conftest import data_dir
from gamelake.operators import requests as rq, routing
from gamelake.plans import log_views, request_views, write_jobs
from gamelake.session import apply_json_settings

FOLDERS = [data_dir("sf0.001"), data_dir("odd")]


def table(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def accepted(spark, folder):
    reqs = spark.read.parquet(f"{folder}/requests.parquet").select("seq", "ts", "method", "path", "body").collect()
    return pyoracle.validate([tuple(r) for r in reqs])[0].values()


@pytest.mark.parametrize("folder", FOLDERS)
def test_erasure(spark, folder, tmp_path):
    def named(text):
        try:
            found = pyoracle.load_json(text)
        except Exception:
            return None
        return found.get("user_name") if isinstance(found, dict) else None

    def owners(source, row):
        if source == "requests":
            return {row["path"][6:] if row["path"].startswith("/user/") else None, named(row["body"]) if row["body"] is not None else None}
        if source == "event_log":
            try:
                user = named(bytes(row["value"]).decode()) if row["value"] is not None else None
            except UnicodeDecodeError:
                user = None
            return {user, bytes(row["key"]).decode(errors="replace") if row["key"] is not None else None}
        prefix, _, name = row["key"].partition(":")
        return {name if prefix in ("inventory", "user-money", "user-guild") else None, row["value"] if row["kind"] == "set" else None}

    buyer = next(a[3] for a in accepted(spark, folder) if a[2] == "purchase_sword")
    names = ["autofarm_x9", buyer, "autofarm_x9", "nobody at all"]
    got = {(r.source, r.user_name): (r.removed, r.remaining) for r in write_jobs.erase_players(spark, folder, str(tmp_path), names).collect()}
    shown = lambda row: json.dumps(row.asDict(), default=str, sort_keys=True)
    for source in ("requests", "event_log", "kv_dump", "store_export"):
        rows = [(row, {n for n in owners(source, row) if isinstance(n, str)}) for row in spark.read.parquet(f"{folder}/{source}.parquet").collect()]
        left = [row for row, found in rows if not found & set(names)]
        for name in set(names):
            assert got.pop((source, name)) == (sum(name in found for _, found in rows), len(left))
        assert Counter(map(shown, spark.read.parquet(str(tmp_path / source)).collect())) == Counter(map(shown, left))
    assert not got and os.path.isdir(tmp_path / "review" / "requests")


def test_jobs_leave_their_tables_behind(spark):
    folder = data_dir("odd")
    log, reqs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("event_log", "requests"))
    for job, wanted in [(log_views.extract_sword, routing.extract_sword(log)), (log_views.extract_guild, routing.extract_guild(log)),
                        (log_views.extract_money, routing.extract_money(log)), (log_views.log_corrupt_records, routing.corrupt_records(log)),
                        (request_views.request_validate, rq.validated_actions(reqs)), (request_views.request_rejects, rq.rejected_requests(reqs))]:
        found = job(spark, folder)
        table = spark.read.parquet(os.path.dirname(found.inputFiles()[0]))
        assert found.schema.names == wanted.schema.names and found.exceptAll(wanted).isEmpty()
        assert found.count() == wanted.count() == table.count() > 0
