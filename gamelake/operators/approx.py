"""Approximate answers that stay cheap at any scale.

* distinct counts use HyperLogLog sketches of a fixed size per group, merged
  map-side: one binary value for daily users, ``approx_count_distinct`` where
  a stream keeps them as state;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters use Misra-Gries summaries: each partition keeps at most k
  counters, so the shuffle carries at most k rows per partition however many
  distinct swords there are, and the summed summaries undercount any sword
  by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.functions.time_buckets import utc_day


def approx_distinct_users(table: DataFrame, by: str, rsd: float) -> DataFrame:
    """(by, users_estimate) with relative standard deviation ``rsd``."""
    return table.groupBy(by).agg(F.approx_count_distinct("user_name", rsd).alias("users_estimate"))


def approx_guild_distinct_users(guilds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per guild (NULL guild its own row).
    At rsd 1%, 5% is five standard deviations."""
    return approx_distinct_users(guilds, "guild_name", rsd)


def approx_daily_active_users(actions: DataFrame, log_registers: int = 16) -> DataFrame:
    """(day, users_estimate): estimated distinct players per UTC day.  With
    2^16 registers, an error of 2% is about five standard deviations."""
    active = actions.filter(F.col("user_name").isNotNull()).select(utc_day(F.col("ts")).alias("day"), "user_name")
    return active.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", log_registers)).alias("users_estimate"))


def approx_amount_quantiles(money: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(event_type, records, p50, p90, p99) of non-null amounts of earns and
    spends; each percentile is an amount that occurs, with rank error at most
    records / accuracy."""
    rows = money.filter(F.col("event_type").isin("earn_money", "spend_money") & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("event_type", "records", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary of ``sword_name`` with at most k
    counters.  Each Arrow batch is counted exactly and merged in; when more
    than k counters remain, the (k+1)-th largest count is subtracted from
    all and non-positive ones are dropped (a mergeable summary: the
    undercount stays within rows / (k + 1))."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            for name, n in pdf["sword_name"].value_counts(dropna=True).items():
                counts[name] = counts.get(name, 0) + int(n)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {name: n - cut for name, n in counts.items() if n > cut}
        yield pd.DataFrame({"sword_name": pd.Series(list(counts), dtype="object"),
                            "purchases_estimate": pd.Series(list(counts.values()), dtype="int64")})
    return summarize


def heavy_hitter_swords(swords: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """(sword_name, purchases_estimate) for the heavy hitters among named
    purchases, in one pass.

    Summaries with k = ceil(1 / error) counters undercount by at most
    ``error`` * N, so a sword with ``share`` * N purchases or more is kept
    (its estimate is at least (share - error) * N) and one below
    (share - error) * N is not.  The total N is a one-row aggregate joined on
    a constant key, so the broadcast side is provably one row.
    """
    k = int(-(-1 // error))
    named = swords.select("sword_name").filter(F.col("sword_name").isNotNull())
    summaries = named.mapInPandas(_misra_gries(k), "sword_name STRING, purchases_estimate BIGINT")
    estimates = summaries.groupBy("sword_name").agg(F.sum("purchases_estimate").alias("purchases_estimate"))
    total = named.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(0))
    return (estimates.withColumn("_k", F.lit(0))
            .join(F.broadcast(total), "_k")
            .filter(F.col("purchases_estimate") >= F.col("_n") * F.lit(share - error))
            .select("sword_name", "purchases_estimate"))
