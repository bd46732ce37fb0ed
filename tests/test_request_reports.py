"""Request-side reports against plain-Python recomputations over the
brute-force validated actions of the odd data set."""

import collections
import datetime as dt

import pytest

import pyoracle
from conftest import data_dir
from gamelake.operators import reports
from gamelake.plans import request_views as rv
from gamelake.session import apply_json_settings


@pytest.fixture(scope="module")
def odd(spark):
    apply_json_settings(spark)
    folder = data_dir("odd")
    raw = spark.read.parquet(folder + "/requests.parquet").select("seq", "ts", "method", "path", "body").collect()
    actions, _ = pyoracle.validate([tuple(r) for r in raw])
    return folder, sorted(actions.values(), key=lambda a: a[0])


def _day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def test_action_messages(spark, odd):
    folder, acts = odd
    money = [(a[0], a[2], a[3], a[6]) for a in acts if a[2] in ("earn_money", "spend_money")]
    ledger = {r[0]: r for r in pyoracle.wallet_fold(money)[0]}
    want = {}
    for seq, ts, action, user, sword, guild, amount in acts:
        if action == "default":
            want[seq] = "This is the default response!\n"
        elif action == "purchase_sword":
            want[seq] = f"Successfully purchased a sword({sword}) for user({user})"
        elif action == "earn_money":
            want[seq] = f"User({user}) earned ${amount}.)"
        elif action == "spend_money":
            _, _, _, _, before, _, ok = ledger[seq]
            want[seq] = (f"User({user}) spent ${amount}.)" if ok
                         else f"does not have enough money -- current_money:({before if before is not None else 0})")
        elif action == "join_guild":
            want[seq] = f"User({user}) successfully joined a guild({guild})"
        elif action == "leave_guild":
            want[seq] = f"User({user}) successfully left a guild({guild})"
    got = {r.seq: r.message for r in rv.action_messages(spark, folder).collect()}
    assert got == want


def test_status_read_responses(spark, odd):
    folder, acts = odd
    want = {}
    history = []
    for a in acts:
        if a[2] == "view_status":
            inv, guild, money = pyoracle.status(history).get(a[3], ([], None, None))
            want[a[0]] = (a[3], inv, guild, money)
        history.append(a)
    got = {r.seq: (r.user_name, list(r.inventory), r.guild, r.money)
           for r in rv.status_read_responses(spark, folder).collect()}
    assert got == want


def test_daily_counts_and_activity(spark, odd):
    folder, acts = odd
    per_day = collections.defaultdict(lambda: [0, set()])
    for seq, ts, action, user, *_ in acts:
        cell = per_day[(_day(ts), action)]
        cell[0] += 1
        if user is not None:
            cell[1].add(user)
    got = {(r.day, r.action): (r.actions, r.users) for r in rv.daily_action_counts(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in per_day.items()}

    kinds = ["purchase_sword", "earn_money", "spend_money", "join_guild", "leave_guild", "view_status"]
    profile = {}
    for seq, ts, action, user, *_ in acts:
        if user is None:
            continue
        p = profile.setdefault(user, [0] * 6 + [ts, ts])
        p[kinds.index(action)] += 1
        p[6], p[7] = min(p[6], ts), max(p[7], ts)
    got = {r.user_name: [r.purchases, r.earns, r.spends, r.joins, r.leaves, r.status_reads, r.first_ts, r.last_ts]
           for r in rv.user_activity_summary(spark, folder).collect()}
    assert got == profile


def test_guild_and_sword_reports(spark, odd):
    folder, acts = odd
    churn = collections.defaultdict(lambda: [0, 0, set()])
    buyers = collections.defaultdict(lambda: [0, set()])
    for seq, ts, action, user, sword, guild, amount in acts:
        if action in ("join_guild", "leave_guild"):
            c = churn[guild]
            c[0 if action == "join_guild" else 1] += 1
            c[2].add(user)
        elif action == "purchase_sword":
            buyers[sword][0] += 1
            buyers[sword][1].add(user)
    got = {r.guild_name: (r.joins, r.leaves, r.users) for r in rv.guild_join_leave_counts(spark, folder).collect()}
    assert got == {g: (c[0], c[1], len(c[2])) for g, c in churn.items()}
    got = {r.sword_name: (r.purchases, r.buyers) for r in rv.sword_buyers(spark, folder).collect()}
    assert got == {s: (b[0], len(b[1])) for s, b in buyers.items()}

    last = {}
    for seq, ts, action, user, sword, guild, amount in acts:
        if action in ("join_guild", "leave_guild"):
            last[(guild, user)] = action
    roster = collections.defaultdict(list)
    for (guild, user), action in last.items():
        if action == "join_guild":
            roster[user].append(guild)
    want = {u: (len(g), sorted(g, key=lambda s: s.encode())) for u, g in roster.items() if len(g) >= 2}
    got = {r.user_name: (r.guilds, list(r.guild_list)) for r in rv.multi_guild_members(spark, folder).collect()}
    assert got == want

    current, by_guild = {}, collections.Counter()
    for seq, ts, action, user, sword, guild, amount in acts:
        if action == "purchase_sword":
            by_guild[(current.get(user), sword)] += 1
        elif action == "join_guild":
            current[user] = guild
        elif action == "leave_guild":
            current[user] = ""
    got = {(r.guild, r.sword_name): r.purchases for r in rv.sword_popularity_by_guild(spark, folder).collect()}
    assert got == dict(by_guild)


def test_money_reports(spark, odd):
    folder, acts = odd
    money = [(a[0], a[2], a[3], a[6]) for a in acts if a[2] in ("earn_money", "spend_money")]
    ledger, _ = pyoracle.wallet_fold(money)
    ts = {a[0]: a[1] for a in acts}
    flow = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    rate = collections.defaultdict(lambda: [0, 0])
    credit = collections.defaultdict(lambda: [0, 0])
    for seq, user, action, amount, before, after, ok in ledger:
        f = flow[_day(ts[seq])]
        if action == "earn_money":
            f[0] += 1
            f[1] += amount
            credit[user][0] += amount
            credit[user][1] += 1
        else:
            f[2] += 1
            rate[user][0] += 1
            if ok:
                f[3] += amount
            else:
                f[4] += 1
                rate[user][1] += 1
    got = {r.day: [r.earns, r.earned, r.spends, r.spent, r.refused] for r in rv.daily_money_flow(spark, folder).collect()}
    assert got == dict(flow)
    got = {r.user_name: (r.spends, r.refused, r.refused_share) for r in rv.refused_spend_rate(spark, folder).collect()}
    assert got == {u: (s, f, f / s) for u, (s, f) in rate.items()}
    got = {r.user_name: [r.earned, r.earns] for r in rv.wallet_credit(spark, folder).collect()}
    assert got == dict(credit)


def test_status_lookup_equals_the_full_status(spark):
    folder = data_dir("sf0.001")
    full = {r.user_name: r for r in rv.user_status(spark, folder).collect()}
    names = sorted(full)[::7]
    got = {r.user_name: r for r in rv.user_status_lookup(spark, folder, [*names, names[0], "nobody at all"]).collect()}
    assert got.pop("nobody at all")[1:] == ([], None, None)
    assert got == {name: full[name] for name in names}


@pytest.mark.parametrize("gap", [1800, 86400])
def test_player_sessions(spark, odd, gap):
    folder, acts = odd
    want, last = [], {}
    for a in sorted((a for a in acts if a[3] is not None and a[1] is not None), key=lambda a: a[1]):
        now = last.get(a[3])
        if now is None or a[1] - now[2] > dt.timedelta(seconds=gap):
            now = last[a[3]] = [a[3], a[1], a[1], 0, 0, 0, 0]
            want.append(now)
        now[2] = a[1]
        now[3] += 1
        for i, kind in enumerate(("purchase_sword", "earn_money", "spend_money")):
            now[4 + i] += a[2] == kind
    got = [list(r) for r in rv.player_sessions(spark, folder, gap).collect() if r.session_start is not None]
    assert sorted(got) == sorted(want)


def test_a_pause_of_exactly_the_gap_stays_in_the_session(spark):
    at = dt.datetime(2026, 1, 1, 23, 50)
    rows = [("u", at + dt.timedelta(seconds=s), "earn_money") for s in (0, 1800, 3600, 5401)]
    got = reports.player_sessions(spark.createDataFrame(rows, "user_name string, ts timestamp, action string")).collect()
    assert sorted(r.actions for r in got) == [1, 3]


def test_player_retention(spark, odd):
    folder, acts = odd
    days = collections.defaultdict(set)
    for a in acts:
        if a[3] is not None and a[1] is not None:
            days[a[3]].add(_day(a[1]))
    sizes = collections.Counter(min(d) for d in days.values())
    players = collections.Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    want = {(first, since, sizes[first], n) for (first, since), n in players.items()}
    assert {tuple(r) for r in rv.player_retention(spark, folder).collect()} == want
