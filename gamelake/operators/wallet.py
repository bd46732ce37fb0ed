"""Player wallets: an ordered fold over each player's earns and spends.

A wallet is not a running sum: whether a spend is accepted depends on the
balance it meets, which depends on earlier refusals.  The fold therefore runs
per player in ``seq`` order.  Rows are hash-partitioned by player and sorted
by (player, seq) inside each partition (Spark's external sort, so it spills
instead of holding a player's history in memory); ``mapInPandas`` then walks
the sorted Arrow batches with O(1) state per partition.

Two rule sets exist:

``intended`` (default)
    earn ``a``: balance ``a`` without a wallet, else ``b + a``.  Spend ``a``
    without a wallet: refused if ``a > 0``, else accepted with balance ``-a``.
    Spend with balance ``b``: refused if ``b < a``, else ``b - a``.
``literal``
    the original server: a spend without a wallet is accepted and sets the
    balance to ``a``; an accepted spend sets it to ``a - b``.

Refused spends change nothing.

One task can fold a player's history only so fast.  Over many rows, the
intended rules are therefore applied in parallel first: prefix sums and maxima
over buckets of a history give a balance that the player has at least, and a
spend within it is accepted for certain.  Only the other spends are folded, with
the net sums between them, and one more prefix sum gives every balance.  A
rich player's history then leaves next to nothing to fold; a player who keeps
asking for more than they have leaves those spends, as narrow rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.operators import sequence
from gamelake.session import work_dir

SEMANTICS = ("intended", "literal")

LEDGER_SCHEMA = ("seq BIGINT, ts TIMESTAMP, user_name STRING, action STRING, amount BIGINT, "
                 "balance_before BIGINT, balance_after BIGINT, accepted BOOLEAN, last_for_user BOOLEAN")

# Opening balances (from a store dump) enter the fold as this pseudo action,
# ordered before every real action of the player.
OPENING = "opening_balance"
_OPENING_SEQ = -(2 ** 63)


def as_bigint(balance: int) -> int | None:
    """A balance as the ledger shows it: NULL beyond 64 bits, though the fold goes on with it."""
    return balance if -2 ** 63 <= balance < 2 ** 63 else None


def _fold_partition(semantics: str):
    literal = semantics == "literal"

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user = None          # player of the previous row
        has = False          # that player has a wallet
        bal = 0              # and its balance
        held = None          # last output row, held until the next row shows whether it ends a player
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            users = pdf["user_name"].tolist()
            actions = pdf["action"].tolist()
            amounts = pdf["amount"].tolist()
            before = [None] * n
            after = [None] * n
            accepted = [True] * n
            for i in range(n):
                u = users[i]
                if u != user:
                    user, has, bal = u, False, 0
                a = amounts[i]
                act = actions[i]
                before[i] = as_bigint(bal) if has else None
                if act == OPENING:
                    has, bal = True, int(a)
                elif act == "earn_money":
                    a = int(a)
                    bal = bal + a if has else a
                    has = True
                elif not has:
                    a = int(a)
                    if literal:
                        has, bal = True, a
                    elif a > 0:
                        accepted[i] = False
                    else:
                        has, bal = True, -a
                else:
                    a = int(a)
                    if bal < a:
                        accepted[i] = False
                    else:
                        bal = a - bal if literal else bal - a
                after[i] = as_bigint(bal) if has else None
            out = pd.DataFrame({
                "seq": pdf["seq"].to_numpy(),
                "ts": pdf["ts"],
                "user_name": users,
                "action": actions,
                "amount": pdf["amount"],
                "balance_before": pd.array(before, dtype="Int64"),
                "balance_after": pd.array(after, dtype="Int64"),
                "accepted": accepted,
            })
            nxt = out["user_name"].shift(-1)
            out["last_for_user"] = out["user_name"] != nxt
            if held is not None:
                held["last_for_user"] = held["user_name"].iloc[0] != out["user_name"].iloc[0]
                yield held
            held = out.iloc[[n - 1]].copy()
            body = out.iloc[: n - 1]
            if len(body):
                yield body
        if held is not None:
            held["last_for_user"] = True
            yield held

    return fold


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the spends that the bounds left open; ``settled`` is the sum of all certain changes before them."""
    user, spent = None, 0
    for pdf in batches:
        accepted = []
        for name, settled, amount in zip(pdf["user_name"].tolist(), pdf["settled"].tolist(), pdf["amount"].tolist()):
            if name != user:
                user, spent = name, 0
            accepted.append(int(settled or 0) - spent >= amount)
            spent += amount * accepted[-1]
        yield pdf.drop(columns="settled").assign(accepted=accepted)


def _split_ledger(money: DataFrame, width: int) -> DataFrame:
    """The ledger under the intended rules, a player's history spread over buckets of ``seq``."""
    keys, zero = ["user_name"], F.lit(0).cast("decimal(38,0)")
    amount = F.col("amount").cast("decimal(20,0)")  # sums may leave 64 bits
    added = F.col("action") != "spend_money"
    # Before a row the balance is at least ``net``, as if every spend so far had been accepted; at
    # least ``debt``, the sum of negative earns alone; and at least what either bound was at an
    # earlier row less the spends since.
    bounds = sequence.running(money, keys, "seq", {
        "net": F.when(added, amount).otherwise(-F.greatest(amount, zero)), "debt": F.when(added, F.least(amount, zero)).otherwise(zero),
        "opened": F.when(added | (F.col("amount") <= 0), 1).otherwise(0)}, width)
    bounds = bounds.withColumns({c: F.coalesce(c, F.lit(0)).cast("decimal(38,0)") for c in ("net", "debt")}).withColumn("lead", F.col("debt") - F.col("net"))
    bounds = sequence.running(bounds, keys, "seq", {"peak": F.col("lead")}, width, F.max)
    least = F.col("net") + F.greatest("peak", "lead", zero)
    path = work_dir(money.sparkSession, "wallet-bounds")
    (bounds.select("seq", "ts", *keys, "action", "amount", (F.coalesce("opened", F.lit(0)) > 0).alias("has"), (added | (amount <= least)).alias("certain"))
     .write.mode("errorifexists").parquet(path))
    rows = money.sparkSession.read.parquet(path)

    change = F.when(added, amount).otherwise(-amount)
    settled = sequence.running(rows, keys, "seq", {"settled": F.when(F.col("certain"), change).otherwise(zero)}, width).where("not certain")
    columns = "seq BIGINT, ts TIMESTAMP, user_name STRING, action STRING, amount BIGINT, has BOOLEAN, accepted BOOLEAN"
    decided = (settled.select("seq", "ts", *keys, "action", "amount", "has", F.col("settled").cast("string"))
               .repartition("user_name").sortWithinPartitions("user_name", "seq").mapInPandas(_decide, columns))
    every = rows.where("certain").drop("certain").withColumn("accepted", F.lit(True)).unionByName(decided)
    every = sequence.running(every, keys, "seq", {"before": F.when(F.col("accepted"), change).otherwise(zero)}, width)
    every = sequence.neighbour(every, keys, "seq", [], "next_", "next", width)
    before = F.coalesce("before", zero)
    after = before + F.when(F.col("accepted"), change).otherwise(zero)
    return every.select("seq", "ts", "user_name", "action", "amount", F.when(F.col("has"), before.try_cast("bigint")).alias("balance_before"),
                        F.when(F.col("has") | F.col("accepted"), after.try_cast("bigint")).alias("balance_after"), "accepted",
                        F.col("next_seq").isNull().alias("last_for_user"))


def wallet_ledger(actions: DataFrame, semantics: str = "intended",
                  opening: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """Every earn and spend with the balance before and after it.

    ``actions``: accepted actions (seq, ts, action, user_name, amount), one
    row per seq.  ``opening``: optional (user_name, money) balances to start
    from; their pseudo rows are kept in the output with action
    ``opening_balance`` so callers can read balances of players without
    money actions, and are dropped by the public queries.

    With ``width`` (see :func:`sequence.split_width`), the intended rules are
    applied to buckets of so many ``seq`` values in parallel.  The literal
    rules, whose accepted spends turn the balance over, know no such bounds
    and are always folded whole.

    Columns: seq, ts, user_name, action, amount, balance_before,
    balance_after, accepted, last_for_user (the player's final row).
    """
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}, got {semantics!r}")
    money = (actions.filter(F.col("action").isin("earn_money", "spend_money"))
             .select("seq", "ts", "user_name", "action", "amount"))
    if opening is not None:
        money = money.unionByName(opening.filter(F.col("money").isNotNull()).select(
            F.lit(_OPENING_SEQ).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
            "user_name", F.lit(OPENING).alias("action"), F.col("money").cast("bigint").alias("amount")))
    if width and semantics == "intended":
        return _split_ledger(money, width)
    ordered = money.repartition("user_name").sortWithinPartitions("user_name", "seq")
    return ordered.mapInPandas(_fold_partition(semantics), LEDGER_SCHEMA)


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """The public ledger: real earns and spends only."""
    return (ledger.filter(F.col("action") != OPENING)
            .select("seq", "user_name", "action", "amount", "balance_before", "balance_after", "accepted"))


def spend_outcomes(ledger: DataFrame) -> DataFrame:
    """One row per spend: seq, user_name, amount, balance_before, accepted."""
    return (ledger.filter(F.col("action") == "spend_money")
            .select("seq", "user_name", "amount", "balance_before", "accepted"))


def final_balances(ledger: DataFrame) -> DataFrame:
    """(user_name, money): each player's balance after their last row, NULL
    without a wallet.  Read from the row the fold flags, so no second shuffle."""
    return (ledger.filter(F.col("last_for_user"))
            .select("user_name", F.col("balance_after").alias("money")))


def wallet_credit(actions: DataFrame) -> DataFrame:
    """(user_name, earned, earns): total and count of each player's earns.
    A plain sum, aggregated map-side before the shuffle."""
    return (actions.filter(F.col("action") == "earn_money")
            .groupBy("user_name")
            .agg(F.try_sum("amount").cast("bigint").alias("earned"), F.count(F.lit(1)).alias("earns")))
