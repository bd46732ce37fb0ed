"""The business reports as Spark SQL over the published catalog tables.

``publish_typed_tables`` registers ``sword_events``, ``guild_events`` and
``money_events`` as external Parquet tables; analysts query them by name.
These are the three questions the game's report asks, written the way an
analyst would, plus the two it asks but did not compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Purchases per sword.
SWORD_POPULARITY = """
SELECT sword_name, count(*) AS purchases FROM sword_events GROUP BY sword_name
"""

# Best-selling sword, ties by name.
MOST_POPULAR_SWORD = """
SELECT sword_name, count(*) AS purchases FROM sword_events
WHERE sword_name IS NOT NULL GROUP BY sword_name ORDER BY purchases DESC, sword_name LIMIT 1
"""

# Average amount per spend attempt (refused spends are in the log too).
AVG_SPEND_PER_USER = """
SELECT user_name, avg(amount) AS amount FROM money_events
WHERE event_type = 'spend_money' GROUP BY user_name
"""

# Average amount earned per user.
AVG_EARN_PER_USER = """
SELECT user_name, avg(amount) AS amount FROM money_events
WHERE event_type = 'earn_money' GROUP BY user_name
"""

# Users ever seen per guild, leavers included.
GUILD_DISTINCT_USERS = """
SELECT guild_name, count(DISTINCT user_name) AS users FROM guild_events GROUP BY guild_name
"""

REPORTS = {
    "sword_popularity": SWORD_POPULARITY,
    "most_popular_sword": MOST_POPULAR_SWORD,
    "avg_spend_per_user": AVG_SPEND_PER_USER,
    "avg_earn_per_user": AVG_EARN_PER_USER,
    "guild_distinct_users": GUILD_DISTINCT_USERS,
}


def run_report(spark: SparkSession, name: str) -> DataFrame:
    """One report over the catalog tables of the current database."""
    return spark.sql(REPORTS[name])
