"""Property tests of the wallet fold against the brute-force fold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pyoracle
from gamelake.operators import wallet

ACTIONS = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "U1", "u1 "]), st.sampled_from(["earn_money", "spend_money"]),
              st.integers(min_value=-50, max_value=200)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ACTIONS, st.integers(min_value=1, max_value=7))
def test_fold_matches_brute_force(spark, rows, partitions):
    seqs = list(range(len(rows)))
    data = [(seq * 3 + 1, None, action, user, None, None, amount)
            for seq, (user, action, amount) in zip(seqs[::-1], rows)]
    acts = spark.createDataFrame(data, "seq BIGINT, ts TIMESTAMP, action STRING, user_name STRING, "
                                       "sword_name STRING, guild_name STRING, amount BIGINT").repartition(partitions)
    for semantics in ("intended", "literal"):
        ledger = wallet.wallet_ledger(acts, semantics)
        got = {r.seq: (r.seq, r.user_name, r.action, r.amount, r.balance_before, r.balance_after, r.accepted)
               for r in wallet.ledger_rows(ledger).collect()}
        want_rows, want_final = pyoracle.wallet_fold([(s, a, u, m) for s, _, a, u, _, _, m in data],
                                                     literal=semantics == "literal")
        assert got == {r[0]: r for r in want_rows}
        finals = {r.user_name: r.money for r in wallet.final_balances(ledger).collect()}
        assert finals == want_final


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ACTIONS, st.integers(min_value=1, max_value=30), st.dictionaries(st.sampled_from(["u1", "u3"]), st.integers(-90, 90)))
def test_split_histories_match_the_whole_fold(spark, rows, width, opening):
    acts = spark.createDataFrame([(3 * seq + 1, None, action, user, amount) for seq, (user, action, amount) in enumerate(rows)],
                                 "seq BIGINT, ts TIMESTAMP, action STRING, user_name STRING, amount BIGINT")
    opened = spark.createDataFrame(list(opening.items()), "user_name STRING, money BIGINT")
    whole, split = (sorted(map(tuple, wallet.wallet_ledger(acts, opening=opened, width=w).collect())) for w in (None, width))
    assert split == whole


def test_hot_player_is_spread_over_tasks(spark):
    """A player with nearly all rows: each bucket of their history is a group of its own, and few spends are left to fold."""
    from pyspark.sql import functions as F
    acts = spark.range(60_000).select(F.col("id").alias("seq"), F.lit(None).cast("timestamp").alias("ts"), F.when(F.col("id") % 50 == 7, F.concat(F.lit("u"), F.col("id") % 90)).otherwise("hot").alias("user_name"),
                                      F.when(F.col("id") % 3 == 0, "spend_money").otherwise("earn_money").alias("action"), (F.xxhash64("id") % 100).alias("amount"))
    whole, split = wallet.wallet_ledger(acts), wallet.wallet_ledger(acts, width=5000)
    assert whole.exceptAll(split).isEmpty() and split.count() == 60_000


def test_balances_past_64_bits_are_null_and_still_decide(spark):
    from gamelake.operators import wallet
    big = 9 * 10 ** 18
    rows = [(i, None, a, "u", n) for i, (a, n) in enumerate(
        [("earn_money", big), ("earn_money", big), ("spend_money", big), ("spend_money", big)])]
    acts = spark.createDataFrame(rows, "seq BIGINT, ts TIMESTAMP, action STRING, user_name STRING, amount BIGINT")
    got = wallet.wallet_ledger(acts).orderBy("seq").collect()
    assert [(r.balance_after, r.accepted) for r in got] == [(big, True), (None, True), (big, True), (0, True)]
