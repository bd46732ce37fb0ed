"""Business reports over the typed event tables and the actions table.

Sums of 64-bit amounts use ``try_sum``: a total beyond the BIGINT range is
NULL instead of failing the job under ANSI arithmetic.

All of them are grouped aggregates.  Counts, sums and averages aggregate
map-side first (partial aggregation), so a hot key such as one bot account
costs one partial row per map task before the shuffle, not its raw rows.
Top-k reports plan as ``TakeOrderedAndProject`` (a per-task top-k and a
k-row merge), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from gamelake.functions.time_buckets import utc_day


def _sum_or_zero(condition: Column) -> Column:
    """Sum of ``amount`` over rows meeting ``condition``: 0 when there are
    none, NULL when the total does not fit in BIGINT."""
    return (F.when(F.count(F.when(condition, 1)) == 0, F.lit(0))
            .otherwise(F.try_sum(F.when(condition, F.col("amount")))).cast("bigint"))


def sword_popularity(swords: DataFrame) -> DataFrame:
    """(sword_name, purchases) over the sword table; a NULL name is its own row."""
    return swords.groupBy("sword_name").agg(F.count(F.lit(1)).alias("purchases"))


def top_k(table: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows of ``table`` by ``order``, numbered from 1 as ``rank``.

    The numbering window runs over the k selected rows only."""
    if k < 0:
        raise ValueError("k must be non-negative")
    best = table.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def most_popular_swords(popularity: DataFrame, k: int = 1) -> DataFrame:
    """(rank, sword_name, purchases): the ``k`` best sellers, ties by name
    (UTF-8 byte order, which is how Spark compares strings)."""
    named = popularity.filter(F.col("sword_name").isNotNull())
    return top_k(named, k, [F.col("purchases").desc(), F.col("sword_name").asc()],
                 ["sword_name", "purchases"])


def average_amount_per_user(money: DataFrame, event_type: str) -> DataFrame:
    """(user_name, amount): mean of non-null amounts of one money event type
    per user (NULL user is its own row).  Spends are logged before the funds
    check, so refused spends are in the mean."""
    return (money.filter(F.col("event_type") == event_type)
            .groupBy("user_name").agg(F.avg("amount").cast("double").alias("amount")))


def guild_distinct_users(guilds: DataFrame) -> DataFrame:
    """(guild_name, users): distinct users with any guild event, leavers
    included.  The distinct count plans as a (guild, user) de-duplication
    followed by a count, so a large guild is spread over many tasks."""
    return guilds.groupBy("guild_name").agg(F.count_distinct("user_name").alias("users"))


def top_spenders(outcomes: DataFrame, k: int = 10) -> DataFrame:
    """(rank, user_name, spent): players by the sum of their accepted spends."""
    spent = (outcomes.filter(F.col("accepted"))
             .groupBy("user_name").agg(F.try_sum("amount").cast("bigint").alias("spent")))
    return top_k(spent, k, [F.col("spent").desc(), F.col("user_name").asc()], ["user_name", "spent"])


def top_inventory_holders(inventory: DataFrame, k: int = 10) -> DataFrame:
    """(rank, user_name, n_swords): players owning the most swords."""
    return top_k(inventory, k, [F.col("n_swords").desc(), F.col("user_name").asc()], ["user_name", "n_swords"])


def refused_spend_rate(outcomes: DataFrame) -> DataFrame:
    """(user_name, spends, refused, refused_share) per player with a spend."""
    return (outcomes.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("spends"), F.count(F.when(~F.col("accepted"), 1)).alias("refused"))
            .withColumn("refused_share", (F.col("refused") / F.col("spends")).cast("double")))


def daily_money_flow(ledger: DataFrame) -> DataFrame:
    """Per UTC day: earns and earned, spends, spent (accepted only) and refused."""
    earn = F.col("action") == "earn_money"
    spend = F.col("action") == "spend_money"
    return (ledger.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.when(earn, 1)).alias("earns"),
                 _sum_or_zero(earn).alias("earned"),
                 F.count(F.when(spend, 1)).alias("spends"),
                 _sum_or_zero(spend & F.col("accepted")).alias("spent"),
                 F.count(F.when(spend & ~F.col("accepted"), 1)).alias("refused")))


def daily_action_counts(actions: DataFrame) -> DataFrame:
    """(day, action, actions, users) over accepted actions per UTC day."""
    return (actions.groupBy(utc_day(F.col("ts")).alias("day"), "action")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("user_name").alias("users")))


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per player: counts of each action kind and first and last request time."""
    def n(action: str) -> Column:
        return F.count(F.when(F.col("action") == action, 1))
    return (actions.filter(F.col("user_name").isNotNull())
            .groupBy("user_name")
            .agg(n("purchase_sword").alias("purchases"), n("earn_money").alias("earns"),
                 n("spend_money").alias("spends"), n("join_guild").alias("joins"),
                 n("leave_guild").alias("leaves"), n("view_status").alias("status_reads"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def guild_join_leave_counts(actions: DataFrame) -> DataFrame:
    """(guild_name, joins, leaves, users) from accepted guild actions."""
    return (actions.filter(F.col("action").isin("join_guild", "leave_guild"))
            .groupBy("guild_name")
            .agg(F.count(F.when(F.col("action") == "join_guild", 1)).alias("joins"),
                 F.count(F.when(F.col("action") == "leave_guild", 1)).alias("leaves"),
                 F.count_distinct("user_name").alias("users")))


def sword_buyers(actions: DataFrame) -> DataFrame:
    """(sword_name, purchases, buyers) from accepted purchases."""
    return (actions.filter(F.col("action") == "purchase_sword")
            .groupBy("sword_name")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_name").alias("buyers")))


def sword_popularity_by_guild(purchases_with_guild: DataFrame) -> DataFrame:
    """(guild, sword_name, purchases): purchases by the buyer's guild at the time."""
    return (purchases_with_guild.groupBy("guild", "sword_name")
            .agg(F.count(F.lit(1)).alias("purchases")))


def money_totals(money: DataFrame) -> DataFrame:
    """Per user (NULL its own row): earned and spent sums of non-null amounts
    (0 when none) and event counts including NULL amounts."""
    earn = F.col("event_type") == "earn_money"
    spend = F.col("event_type") == "spend_money"
    return (money.groupBy("user_name")
            .agg(F.coalesce(F.sum(F.when(earn, F.col("amount"))), F.lit(0)).cast("bigint").alias("earned"),
                 F.coalesce(F.sum(F.when(spend, F.col("amount"))), F.lit(0)).cast("bigint").alias("spent"),
                 F.count(F.when(earn, 1)).alias("earn_events"),
                 F.count(F.when(spend, 1)).alias("spend_events")))


def money_reconciliation(actions: DataFrame, money_events: DataFrame) -> DataFrame:
    """Per user: accepted earns and spend attempts from the request log next
    to the earn and spend events found in the topic, and whether they agree.

    A mismatch points at events lost or duplicated between the API and the
    topic, or at amounts the 32-bit typed table cannot hold.  Both sides are
    aggregated per user before a single full outer join on user_name.
    """
    earn = F.col("action") == "earn_money"
    spend = F.col("action") == "spend_money"
    requested = (actions.filter(earn | spend).groupBy("user_name")
                 .agg(F.count(F.when(earn, 1)).alias("earns"),
                      _sum_or_zero(earn).alias("earned"),
                      F.count(F.when(spend, 1)).alias("spends"),
                      _sum_or_zero(spend).alias("spend_attempted")))
    logged = (money_totals(money_events)
              .select("user_name", F.col("earn_events").alias("logged_earns"),
                      F.col("earned").alias("logged_earned"), F.col("spend_events").alias("logged_spends"),
                      F.col("spent").alias("logged_spent")))
    joined = requested.join(logged, "user_name", "full")
    zero = F.lit(0).cast("bigint")
    # 0 where a side lacks the user; a total beyond 64 bits stays NULL and matches nothing.
    cols = {c: F.when(F.col("logged_earns" if c.startswith("logged") else "earns").isNotNull(), F.col(c)).otherwise(zero).alias(c) for c in
            ("earns", "logged_earns", "earned", "logged_earned", "spends", "logged_spends",
             "spend_attempted", "logged_spent")}
    out = joined.select("user_name", *cols.values())
    agree = ((F.col("earns") == F.col("logged_earns")) & (F.col("earned") == F.col("logged_earned"))
             & (F.col("spends") == F.col("logged_spends")) & (F.col("spend_attempted") == F.col("logged_spent")))
    return out.withColumn("matches", F.coalesce(agree, F.lit(False)))


def player_sessions(actions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Play sessions: a player's actions with no pause longer than the gap.

    Actions are first summed up per player and stretch of ``gap_seconds``,
    which never spans two sessions.  So the ordered pass sees at most one row
    per stretch, however busy the player.  Actions without a time form a
    session of their own.
    """
    gap = gap_seconds * 1_000_000
    n = lambda action: F.count(F.when(F.col("action") == action, 1))
    micros = F.unix_micros("ts")
    stretches = (actions.filter(F.col("user_name").isNotNull())
                 .groupBy("user_name", F.floor(micros / F.lit(gap)).alias("_stretch"))
                 .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("actions"),
                      n("purchase_sword").alias("purchases"), n("earn_money").alias("earns"), n("spend_money").alias("spends")))
    in_order = Window.partitionBy("user_name").orderBy("_stretch")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    starts = stretches.withColumn("_new", F.when(pause <= gap, 0).otherwise(1))
    return (starts.withColumn("_session", F.sum("_new").over(in_order))
            .groupBy("user_name", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("actions", "purchases", "earns", "spends")])
            .drop("_session"))


def player_retention(actions: DataFrame) -> DataFrame:
    """(cohort_day, days_since, cohort_size, players): of the players who
    started on a UTC day, how many were active so many days later.  Actions
    without a time are left out."""
    days = (actions.filter(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
            .select("user_name", utc_day(F.col("ts")).alias("day")).distinct())
    active = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_name")))
    counted = (active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since"))
               .agg(F.count(F.lit(1)).alias("players")))
    size = F.max(F.when(F.col("days_since") == 0, F.col("players"))).over(Window.partitionBy("cohort_day"))
    return counted.select("cohort_day", "days_since", size.alias("cohort_size"), "players")
