"""Reports over the typed tables, including the three results the original
report printed, rebuilt from inputs made to produce them."""

import pytest
import scenario
from gamelake.operators import approx, reports, requests as rq, wallet
from gamelake.session import apply_json_settings

MONEY = "Accept STRING, Host STRING, user_agent STRING, event_type STRING, user_name STRING, amount INT"


def test_published_sword_counts(spark):
    rows = [(n, "bigsword1") for n in range(636)] + [(n, "smallsword1") for n in range(318)] + [
        (n, "smallsword2") for n in range(315)]
    swords = spark.createDataFrame(rows, "offset BIGINT, sword_name STRING")
    got = {r.sword_name: r.purchases for r in reports.sword_popularity(swords).collect()}
    assert got == {"bigsword1": 636, "smallsword1": 318, "smallsword2": 315}
    top = reports.most_popular_swords(reports.sword_popularity(swords), 2).collect()
    assert [(r.rank, r.sword_name, r.purchases) for r in top] == [(1, "bigsword1", 636), (2, "smallsword1", 318)]


def test_published_average_spend(spark):
    spends = [("user1", 100), ("user1", 200), ("user1", 265), ("user2", 200), ("user3", 300), ("user4", 400),
              ("user5", 400)]
    rows = [(None, None, None, "spend_money", u, a) for u, a in spends] + [
        (None, None, None, "earn_money", "user1", 5000), (None, None, None, "earn_money", "user9", 1)]
    money = spark.createDataFrame(rows, MONEY)
    got = {r.user_name: r.amount for r in reports.average_amount_per_user(money, "spend_money").collect()}
    assert got == {"user1": 188.33333333333334, "user2": 200.0, "user3": 300.0, "user4": 400.0, "user5": 400.0}


def test_published_guild_sizes(spark):
    members = {"guild1": 3, "guild2": 2, "guild3": 9}
    rows = []
    for guild, n in members.items():
        for i in range(n):
            rows.append((guild, f"user{i}", "join_guild"))
            if i % 2 == 0:
                rows.append((guild, f"user{i}", "join_guild"))
    guilds = spark.createDataFrame(rows, "guild_name STRING, user_name STRING, event_type STRING")
    got = {r.guild_name: r.users for r in reports.guild_distinct_users(guilds).collect()}
    assert got == members


def test_top_k_ties_and_short_lists(spark):
    pop = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1), (None, 9)], "sword_name STRING, purchases BIGINT")
    got = [(r.rank, r.sword_name) for r in reports.most_popular_swords(pop, 10).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_approximate_reports_within_bounds(spark):
    rows = [(f"g{i % 4}", f"user{i % 700}") for i in range(5000)]
    guilds = spark.createDataFrame(rows, "guild_name STRING, user_name STRING")
    exact = {r.guild_name: r.users for r in reports.guild_distinct_users(guilds).collect()}
    for r in approx.approx_guild_distinct_users(guilds).collect():
        assert abs(r.users_estimate - exact[r.guild_name]) <= max(1, 0.05 * exact[r.guild_name])
    amounts = spark.createDataFrame([("earn_money", i) for i in range(1, 1001)], "event_type STRING, amount INT")
    q = approx.approx_amount_quantiles(amounts).first()
    assert q.records == 1000 and abs(q.p50 - 500) <= 10 and abs(q.p90 - 900) <= 10 and abs(q.p99 - 990) <= 10
    swords = spark.createDataFrame([(f"s{i % 150}" if i % 2 else "hot",) for i in range(6000)], "sword_name STRING")
    heavy = {r.sword_name: r.purchases_estimate for r in approx.heavy_hitter_swords(swords).collect()}
    assert heavy == {"hot": 3000}


def test_daily_flow_and_refusals(spark):
    apply_json_settings(spark)
    actions = rq.validated_actions(scenario.requests_df(spark))
    ledger = wallet.wallet_ledger(actions)
    flow = reports.daily_money_flow(ledger).collect()
    assert len(flow) == 1
    day = flow[0]
    assert (day.earns, day.earned, day.spends, day.spent, day.refused) == (4, 3000000033, 5, 29, 2)
    rates = {r.user_name: (r.spends, r.refused) for r in reports.refused_spend_rate(wallet.spend_outcomes(ledger)).collect()}
    assert rates == {"ann": (2, 0), "bob": (1, 1), "cy": (2, 1)}
    assert [(r.user_name, r.spent) for r in reports.top_spenders(wallet.spend_outcomes(ledger)).collect()] == [
        ("cy", 20), ("ann", 9)]


def test_money_reconciliation_never_matches_totals_past_64_bits(spark):
    # Made-up earns whose total leaves 64 bits, and whose logged amounts could not be read.
    actions = spark.createDataFrame([("u", "earn_money", 2 ** 63 - 1)] * 2, "user_name STRING, action STRING, amount BIGINT")
    events = spark.createDataFrame([("u", "earn_money", None)] * 2, "user_name STRING, event_type STRING, amount INT")
    row = reports.money_reconciliation(actions, events).first()
    assert row.earned is None and row.logged_earned == 0 and row.matches is False


def test_heavy_hitters_with_many_distinct_swords(spark):
    # Made-up purchases: five heavy swords among thousands of one-off names.
    rows = [(f"heavy{i}",) for i in range(5) for _ in range(400)] + [(f"rare{i}",) for i in range(18000)]
    swords = spark.createDataFrame(rows, "sword_name STRING").repartition(6)
    n = len(rows)
    got = {r.sword_name: r.purchases_estimate for r in approx.heavy_hitter_swords(swords).collect()}
    assert set(got) == {f"heavy{i}" for i in range(5)}
    assert all(abs(v - 400) <= 0.001 * n for v in got.values())
