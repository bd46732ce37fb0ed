"""Log-side reports against plain-Python recomputations over the odd data."""

import collections
import math

import pytest

import pyoracle
from conftest import data_dir
from gamelake.plans import log_views as lv
from gamelake.session import apply_json_settings


@pytest.fixture(scope="module")
def records(spark):
    apply_json_settings(spark)
    folder = data_dir("odd")
    rows = spark.read.parquet(folder + "/event_log.parquet").collect()
    distinct = {(r.topic, r.partition, r.offset): r for r in rows}
    parsed = {pos: pyoracle.read_record(r.value) for pos, r in distinct.items()}
    return folder, {pos: obj for pos, (reason, obj) in parsed.items() if reason is None}


def test_event_type_counts(spark, records):
    folder, events = records
    counts = collections.defaultdict(lambda: [0, set()])
    for obj in events.values():
        c = counts[obj["event_type"]]
        c[0] += 1
        if isinstance(obj.get("user_name"), str):
            c[1].add(obj["user_name"])
    got = {r.event_type: (r.records, r.users) for r in lv.event_type_counts(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}


def test_family_reports(spark, records):
    folder, events = records
    swords = collections.Counter()
    spend, earn = collections.defaultdict(list), collections.defaultdict(list)
    guilds = collections.defaultdict(set)
    for obj in events.values():
        et = obj["event_type"]
        user = pyoracle.typed_string(obj, "user_name")
        if et == "purchase_sword":
            swords[pyoracle.typed_string(obj, "sword_name")] += 1
        elif et in ("earn_money", "spend_money"):
            (earn if et == "earn_money" else spend)[user].append(pyoracle.typed_int32(obj, "amount"))
        elif et in ("join_guild", "leave_guild"):
            guilds[pyoracle.typed_string(obj, "guild_name")].add(user)
    assert {r.sword_name: r.purchases for r in lv.sword_popularity(spark, folder).collect()} == dict(swords)

    def mean(values):
        vals = [v for v in values if v is not None]
        return sum(vals) / len(vals) if vals else None

    for job, table in ((lv.avg_spend_per_user, spend), (lv.avg_earn_per_user, earn)):
        got = {r.user_name: r.amount for r in job(spark, folder).collect()}
        want = {u: mean(v) for u, v in table.items()}
        assert got.keys() == want.keys()
        for u in want:
            assert (got[u] is None and want[u] is None) or math.isclose(got[u], want[u], rel_tol=1e-12)
    got = {r.guild_name: r.users for r in lv.guild_distinct_users(spark, folder).collect()}
    assert got == {g: len({u for u in users if u is not None}) for g, users in guilds.items()}
    top = lv.most_popular_sword(spark, folder).collect()
    named = [(-n, s.encode()) for s, n in swords.items() if s is not None]
    best = min(named)
    assert [(r.rank, r.sword_name, r.purchases) for r in top] == [(1, best[1].decode(), -best[0])]


def test_quantiles_within_rank_bounds(spark, records):
    folder, events = records
    amounts = collections.defaultdict(list)
    for obj in events.values():
        if obj["event_type"] in ("earn_money", "spend_money"):
            a = pyoracle.typed_int32(obj, "amount")
            if a is not None:
                amounts[obj["event_type"]].append(a)
    for r in lv.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r.event_type])
        n = len(values)
        assert r.records == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
