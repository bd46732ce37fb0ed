"""Jobs over the API's request log.  Each takes a session and the folder
holding the raw tables, and returns a lazy DataFrame.

Every job starts from the same validated actions: routes and bodies checked,
the body parsed once, copies of a request dropped after the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions import messages
from gamelake.operators import approx, recommend, reports, requests as rq, sequence, state, wallet
from gamelake.plans import write_jobs
from gamelake.session import apply_json_settings, work_dir
from gamelake.sources.tables import read_requests


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_json_settings(spark)
    return read_requests(spark, data_dir)


def actions(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """Validated player actions, one row per accepted request.  Jobs that
    read the actions in several branches ask for the ``shared`` form, so
    the requests are scanned, parsed and de-duplicated once."""
    return rq.validated_actions(_requests(spark, data_dir), shared=shared)


def request_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action each request asks for, from method and path alone."""
    return rq.classify_requests(_requests(spark, data_dir))


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted requests as player actions, and refused ones beside them."""
    return write_jobs.write_assessed(spark, read_requests(spark, data_dir), work_dir(spark, "validated"))[0]


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write refused requests, with the first failing check, to a quarantine table."""
    return write_jobs.written(rq.rejected_requests(_requests(spark, data_dir)), "rejects")


def amount_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server's integer reading of every money request's amount."""
    return rq.amount_coercions(_requests(spark, data_dir))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused requests counted per method, path and reason."""
    return rq.reject_counts(rq.rejected_requests(_requests(spark, data_dir)))


def duplicate_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the collectors delivered more than once."""
    return rq.duplicate_requests(read_requests(spark, data_dir).select("seq"))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted actions per UTC day and action, with distinct players."""
    return reports.daily_action_counts(actions(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: how often they bought, earned, spent, joined, left and read status."""
    return reports.user_activity_summary(actions(spark, data_dir))


def user_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's swords, newest first."""
    return state.user_inventory(actions(spark, data_dir))


def wallet_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total earned per player."""
    return wallet.wallet_credit(actions(spark, data_dir))


def _split_width(spark: SparkSession, data_dir: str) -> int | None:
    """How to split players' histories, from one cheap pass over the raw seq
    column; None where all requests fit one task."""
    return sequence.split_width(read_requests(spark, data_dir).select("seq"), "seq")


def _ledger(spark: SparkSession, data_dir: str, semantics: str = "intended") -> DataFrame:
    width = _split_width(spark, data_dir) if semantics == "intended" else None
    return wallet.wallet_ledger(actions(spark, data_dir), semantics, width=width)


def wallet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final balance per player, spends refused when they exceed the balance."""
    return wallet.final_balances(_ledger(spark, data_dir))


def wallet_balance_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final balance per player under the original server's wallet rules."""
    return wallet.final_balances(_ledger(spark, data_dir, "literal"))


def spend_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spend with the balance it met and whether it was accepted."""
    return wallet.spend_outcomes(_ledger(spark, data_dir))


def spend_outcomes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spend under the original server's wallet rules."""
    return wallet.spend_outcomes(_ledger(spark, data_dir, "literal"))


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted earn and spend with the balance before and after."""
    return wallet.ledger_rows(_ledger(spark, data_dir))


def daily_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money earned, spent and refused per UTC day."""
    return reports.daily_money_flow(_ledger(spark, data_dir))


def refused_spend_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each player's spends refused for lack of money."""
    return reports.refused_spend_rate(spend_outcomes(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k players who actually spent the most."""
    return reports.top_spenders(spend_outcomes(spark, data_dir), k)


def guild_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members of every guild."""
    return state.guild_roster(actions(spark, data_dir))


def guild_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current member count per guild."""
    return state.guild_member_count(guild_roster(spark, data_dir))


def multi_guild_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players on several rosters at once."""
    return state.multi_guild_members(guild_roster(spark, data_dir))


def user_current_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's current guild, '' after a leave."""
    return state.user_current_guild(actions(spark, data_dir))


def user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory, current guild and money of every player."""
    return state.user_status(actions(spark, data_dir, shared=True), width=_split_width(spark, data_dir))


def user_status_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player status with the original server's wallet rules."""
    return state.user_status(actions(spark, data_dir, shared=True), "literal")


def user_status_lookup(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Status of the listed players; by default every player who read their status."""
    acts = actions(spark, data_dir, shared=True)
    if names is None:
        wanted = acts.filter(F.col("action") == "view_status").select("user_name")
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "user_name STRING")
    wanted = wanted.distinct()
    # Only the listed players' actions reach the aggregates and the wallet fold.
    return state.status_lookup(state.user_status(acts.join(wanted, "user_name", "left_semi"), width=_split_width(spark, data_dir)), wanted)


def status_read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status read answered with the state at that moment."""
    return state.status_read_responses(actions(spark, data_dir), _split_width(spark, data_dir))


def top_inventory_holders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k players owning the most swords."""
    return reports.top_inventory_holders(user_inventory(spark, data_dir), k)


def guild_join_leave_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins, leaves and distinct players per guild."""
    return reports.guild_join_leave_counts(actions(spark, data_dir))


def _seq_width(spark: SparkSession, data_dir: str) -> int:
    """Bucket width for per-player sequence lookups, from one cheap pass
    over the raw seq column."""
    return sequence.bucket_width(read_requests(spark, data_dir).select("seq"), "seq")


def guild_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership periods per player and guild."""
    return state.guild_membership_spells(actions(spark, data_dir), _seq_width(spark, data_dir))


def sword_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and distinct buyers per sword."""
    return reports.sword_buyers(actions(spark, data_dir))


def sword_popularity_by_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per sword by the buyer's guild at the time."""
    purchases = state.guild_at_purchase(actions(spark, data_dir), _seq_width(spark, data_dir))
    return reports.sword_popularity_by_guild(purchases)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active players per UTC day."""
    return approx.approx_daily_active_users(actions(spark, data_dir))


def action_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply text of every accepted request except status reads.

    Money replies come straight from the wallet ledger (which knows whether a
    spend was accepted and the balance it met); the rest from the actions.
    The two halves are unioned, so no join on seq is needed.
    """
    acts = actions(spark, data_dir, shared=True)
    ledger = wallet.ledger_rows(wallet.wallet_ledger(acts, width=_split_width(spark, data_dir)))
    other = acts.filter(F.col("action").isin("default", "purchase_sword", "join_guild", "leave_guild"))
    return other.select("seq", messages.plain_message().alias("message")).unionByName(
        ledger.select("seq", messages.money_message().alias("message")))


def player_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How often and how long people play: actions grouped into sessions."""
    return reports.player_sessions(actions(spark, data_dir), gap_seconds)


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players of each starting day come back on later days."""
    return reports.player_retention(actions(spark, data_dir))


def sword_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Swords for each player, judging by what players with the same swords bought."""
    return recommend.sword_recommendations(actions(spark, data_dir), k)
