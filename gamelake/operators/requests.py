"""From raw API requests to validated player actions.

The game API has seven routes.  A request is routed by its exact method and
path; the five routes that change state need a JSON object body with
``user_name`` and one more field.  A request that fails routing or body
checks is refused before anything is logged, with the first failing check as
its reason.  Everything here is a narrow projection (no shuffle) except the
de-duplication by ``seq``: the collectors deliver about one request in a
hundred twice, and copies share ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import json_values as jv

# The game API's routes: HTTP method, exact path, and the action it performs.
ROUTES = [
    ("GET", "/", "default"),
    ("POST", "/sword", "purchase_sword"),
    ("POST", "/money", "earn_money"),
    ("DELETE", "/money", "spend_money"),
    ("PUT", "/guild", "join_guild"),
    ("DELETE", "/guild", "leave_guild"),
]
STATUS_PREFIX = "/user/"

# The field each state-changing action needs besides user_name.
PAYLOAD_FIELD = {
    "purchase_sword": "sword_name",
    "earn_money": "amount",
    "spend_money": "amount",
    "join_guild": "guild_name",
    "leave_guild": "guild_name",
}
MONEY_ACTIONS = ("earn_money", "spend_money")
GUILD_ACTIONS = ("join_guild", "leave_guild")
STATE_ACTIONS = tuple(PAYLOAD_FIELD)

ACTION_COLUMNS = ["seq", "ts", "action", "user_name", "sword_name", "guild_name", "amount"]
REJECT_COLUMNS = ["seq", "method", "path", "reason"]


def path_user(method: Column, path: Column) -> Column:
    """NAME of a ``GET /user/NAME`` status read (non-empty, no '/'), else NULL."""
    name = F.substring(path, len(STATUS_PREFIX) + 1, 1 << 30)
    return F.when((method == "GET") & path.startswith(STATUS_PREFIX) & (F.length(name) > 0)
                  & ~name.contains("/"), name)


def route_action(method: Column, path: Column) -> Column:
    """The action a request asks for, from method and path alone; ``unknown``
    when nothing matches (case, trailing slashes and other methods matter)."""
    expr = F.when(path_user(method, path).isNotNull(), F.lit("view_status"))
    for verb, route, action in ROUTES:
        expr = expr.when((method == verb) & (path == route), F.lit(action))
    return expr.otherwise(F.lit("unknown"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (copies of a request are identical rows)."""
    return requests.dropDuplicates(["seq"])


def classify_requests(requests: DataFrame) -> DataFrame:
    """(seq, action, path_user) per distinct request; the body is not read."""
    return (requests
            .select("seq",
                    route_action(F.col("method"), F.col("path")).alias("action"),
                    path_user(F.col("method"), F.col("path")).alias("path_user"))
            .distinct())


def _distinct_by_seq(rows: DataFrame) -> DataFrame:
    """One row per seq.  Copies of a request are identical, so every column
    derived from a row is identical too; plain ``distinct`` then plans as a
    hash aggregate on the row, where ``dropDuplicates(["seq"])`` would need a
    sort-based ``first`` over string columns.  Map columns cannot be grouped
    on, so rows carrying one fall back to ``dropDuplicates``."""
    if any(f.dataType.typeName() == "map" for f in rows.schema.fields):
        return rows.dropDuplicates(["seq"])
    return rows.distinct()


def assess_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every request row (copies included) with its action, fields and verdict.

    Columns: seq, ts, method, path, action, user_name, sword_name, guild_name,
    amount, reason (NULL when accepted) and any ``keep`` columns.  The body is
    parsed once, into a VARIANT, and only for the payload routes.
    """
    action = route_action(F.col("method"), F.col("path"))
    needs_body = action.isin(*STATE_ACTIONS)
    routed = requests.select(
        "seq", "ts", "method", "path", *keep,
        action.alias("action"),
        path_user(F.col("method"), F.col("path")).alias("_path_user"),
        F.when(needs_body, F.col("body")).alias("_body"),
    ).withColumn("_doc", jv.parse_document(F.col("_body")))

    doc = F.col("_doc")
    raw_amount = jv.field(doc, "amount")
    fields = routed.select(
        "seq", "ts", "method", "path", *keep, "action", "_path_user",
        jv.staged(jv.is_document(doc, F.col("_body")) & jv.starts_object(F.col("_body"))).alias("_is_object"),
        jv.staged(jv.string_value(jv.field(doc, "user_name"))).alias("_user"),
        jv.staged(jv.string_value(jv.field(doc, "sword_name"))).alias("_sword"),
        jv.staged(jv.string_value(jv.field(doc, "guild_name"))).alias("_guild"),
        jv.staged(raw_amount.isNotNull()).alias("_has_amount"),
        jv.staged(jv.coerce_amount(raw_amount)).alias("_amount"),
    )

    act = F.col("action")
    user, sword, guild, amount = F.col("_user"), F.col("_sword"), F.col("_guild"), F.col("_amount")
    field_missing = (user.isNull()
                     | ((act == "purchase_sword") & sword.isNull())
                     | (act.isin(*GUILD_ACTIONS) & guild.isNull())
                     | (act.isin(*MONEY_ACTIONS) & ~F.col("_has_amount")))
    reason = (F.when(act == "unknown", F.lit("unknown_route"))
              .when(act.isin(*STATE_ACTIONS) & ~F.col("_is_object"), F.lit("malformed_body"))
              .when(act.isin(*STATE_ACTIONS) & field_missing, F.lit("missing_field"))
              .when(act.isin(*MONEY_ACTIONS) & amount.isNull(), F.lit("invalid_amount")))
    # A refused request carries no fields, only its reason.
    ok = reason.isNull()
    return fields.select(
        "seq", "ts", "method", "path", *keep, "action",
        F.when(act == "view_status", F.col("_path_user"))
         .when(ok & act.isin(*STATE_ACTIONS), user).alias("user_name"),
        F.when(ok & (act == "purchase_sword"), sword).alias("sword_name"),
        F.when(ok & act.isin(*GUILD_ACTIONS), guild).alias("guild_name"),
        F.when(ok & act.isin(*MONEY_ACTIONS), amount).alias("amount"),
        reason.alias("reason"),
    )


def validated_actions(requests: DataFrame, keep: tuple[str, ...] = (), shared: bool = False) -> DataFrame:
    """Accepted requests as actions, one row per ``seq``.

    Columns: seq, ts, action, user_name, sword_name, guild_name, amount (and
    ``keep``).  Copies are dropped after the projection, so the shuffle moves
    only the narrow action rows.

    With ``shared`` the result sits behind a staging projection, so filters
    of later branches stay above it: every branch of a job then has the same
    scan, parse and de-duplication below, which Spark runs once and reuses
    (one exchange, read by all branches) instead of once per branch.
    """
    actions = _distinct_by_seq(assess_requests(requests, keep)
                               .filter(F.col("reason").isNull())
                               .select(*ACTION_COLUMNS, *keep))
    if shared:
        actions = actions.select(*[jv.staged(F.col(c)).alias(c) for c in actions.columns])
    return actions


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Refused requests, one row per ``seq``: seq, method, path, reason."""
    return (assess_requests(requests)
            .filter(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS)
            .distinct())


def split_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Assessed requests, one row per ``seq``, accepted and refused together.

    Use it to write the actions table and the reject quarantine from a single
    scan and parse.
    """
    return _distinct_by_seq(assess_requests(requests, keep))


def amount_coercions(requests: DataFrame) -> DataFrame:
    """(seq, amount) for every earn or spend request whose body is a JSON
    object holding ``amount``; amount is the server's conversion or NULL."""
    is_money = F.col("method").isin("POST", "DELETE") & (F.col("path") == "/money")
    parsed = (requests.filter(is_money)
              .select("seq", F.col("body").alias("_body"))
              .withColumn("_doc", jv.parse_document(F.col("_body"))))
    raw = jv.field(F.col("_doc"), "amount")
    ok = jv.is_document(F.col("_doc"), F.col("_body")) & jv.starts_object(F.col("_body")) & raw.isNotNull()
    staged = parsed.select("seq", jv.staged(ok).alias("_ok"), jv.staged(jv.coerce_amount(raw)).alias("amount"))
    return staged.filter(F.col("_ok")).select("seq", "amount").distinct()


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Refused requests per (method, path, reason) with the first seq."""
    return (rejects.groupBy("method", "path", "reason")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("seq").alias("first_seq")))


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """(seq, copies) for every seq delivered more than once."""
    return (requests.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# Reference SQL (DuckDB dialect) for the body-free request jobs; the tests
# compare the jobs with it.

DUPLICATE_REQUESTS_SQL = """
SELECT seq, count(*) AS copies FROM requests GROUP BY seq HAVING count(*) > 1
"""

CLASSIFY_REQUESTS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, method, path,
         method = 'GET' AND starts_with(path, '/user/') AND length(path) > 6
           AND strpos(substr(path, 7), '/') = 0 AS is_status
  FROM requests)
SELECT seq,
       CASE WHEN is_status THEN 'view_status'
            WHEN method = 'GET' AND path = '/' THEN 'default'
            WHEN method = 'POST' AND path = '/sword' THEN 'purchase_sword'
            WHEN method = 'POST' AND path = '/money' THEN 'earn_money'
            WHEN method = 'DELETE' AND path = '/money' THEN 'spend_money'
            WHEN method = 'PUT' AND path = '/guild' THEN 'join_guild'
            WHEN method = 'DELETE' AND path = '/guild' THEN 'leave_guild'
            ELSE 'unknown' END AS action,
       CASE WHEN is_status THEN substr(path, 7) END AS path_user
FROM r
"""
