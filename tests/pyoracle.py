"""Brute-force, Spark-free versions of the core jobs, for tests.

They follow the written rules directly with the standard library: JSON via
``json.loads`` (numbers as Decimal, so nothing is rounded), state via plain
Python loops over rows sorted by seq.  Slow, but obviously right, which is
what a test oracle needs.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

ROUTES = {("GET", "/"): "default", ("POST", "/sword"): "purchase_sword", ("POST", "/money"): "earn_money",
          ("DELETE", "/money"): "spend_money", ("PUT", "/guild"): "join_guild", ("DELETE", "/guild"): "leave_guild"}
FIELD = {"purchase_sword": "sword_name", "earn_money": "amount", "spend_money": "amount",
         "join_guild": "guild_name", "leave_guild": "guild_name"}
_INT_TEXT = re.compile(r"[+-]?[0-9]+")


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


def load_json(text):
    """json.loads that rejects NaN/Infinity and keeps numbers exact."""
    return json.loads(text, parse_float=Decimal, parse_int=int, parse_constant=_reject_constant)


def route(method, path):
    if method == "GET" and path.startswith("/user/") and len(path) > 6 and "/" not in path[6:]:
        return "view_status", path[6:]
    return ROUTES.get((method, path), "unknown"), None


def coerce_amount(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        out = v
    elif isinstance(v, Decimal):
        try:
            out = int(v)
        except (InvalidOperation, OverflowError, ValueError):
            return None
    elif isinstance(v, str):
        s = v.strip()
        if not _INT_TEXT.fullmatch(s):
            return None
        out = int(s)
    else:
        return None
    return out if INT64_MIN <= out <= INT64_MAX else None


def assess(method, path, body):
    """(action, user, sword, guild, amount, reason)."""
    action, user = route(method, path)
    if action == "unknown":
        return action, None, None, None, None, "unknown_route"
    if action in ("default", "view_status"):
        return action, user, None, None, None, None
    try:
        if body is None:
            raise _Bad()
        obj = load_json(body)
    except (ValueError, _Bad, RecursionError):
        return action, None, None, None, None, "malformed_body"
    if not isinstance(obj, dict):
        return action, None, None, None, None, "malformed_body"
    user = obj.get("user_name")
    field = FIELD[action]
    other = obj.get(field)
    if not isinstance(user, str):
        return action, None, None, None, None, "missing_field"
    if field == "amount":
        if field not in obj:
            return action, None, None, None, None, "missing_field"
        amount = coerce_amount(other)
        if amount is None:
            return action, None, None, None, None, "invalid_amount"
        return action, user, None, None, amount, None
    if not isinstance(other, str):
        return action, None, None, None, None, "missing_field"
    if field == "sword_name":
        return action, user, other, None, None, None
    return action, user, None, other, None, None


def validate(request_rows):
    """request rows (seq, ts, method, path, body) -> (actions, rejects) keyed by seq."""
    actions, rejects = {}, {}
    for seq, ts, method, path, body in request_rows:
        action, user, sword, guild, amount, reason = assess(method, path, body)
        if reason is None:
            actions[seq] = (seq, ts, action, user, sword, guild, amount)
        else:
            rejects[seq] = (seq, method, path, reason)
    return actions, rejects


def wallet_fold(actions, literal=False):
    """actions: iterable of (seq, action, user, amount) -> (ledger rows, final balances)."""
    by_user = {}
    for row in sorted(actions, key=lambda r: r[0]):
        by_user.setdefault(row[2], []).append(row)
    ledger, final = [], {}
    for user, rows in by_user.items():
        bal = None
        for seq, action, _, a in rows:
            before, ok = bal, True
            if action == "earn_money":
                bal = a if bal is None else bal + a
            elif bal is None:
                if literal:
                    bal = a
                elif a > 0:
                    ok = False
                else:
                    bal = -a
            elif bal < a:
                ok = False
            else:
                bal = a - bal if literal else bal - a
            ledger.append((seq, user, action, a, before, bal, ok))
        final[user] = bal
    return ledger, final


def status(actions, literal=False):
    """user -> (inventory list, guild, money) over accepted actions."""
    acts = sorted(actions, key=lambda r: r[0])
    users, inv, guild = set(), {}, {}
    money_rows = []
    for seq, ts, action, user, sword, gname, amount in acts:
        if action in FIELD:
            users.add(user)
        if action == "purchase_sword":
            inv.setdefault(user, []).insert(0, sword)
        elif action == "join_guild":
            guild[user] = gname
        elif action == "leave_guild":
            guild[user] = ""
        elif action in ("earn_money", "spend_money"):
            money_rows.append((seq, action, user, amount))
    _, final = wallet_fold(money_rows, literal)
    return {u: (inv.get(u, []), guild.get(u), final.get(u)) for u in users}


def read_record(value):
    """(reason, obj) for an event-log value."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = load_json(text)
    except (ValueError, _Bad, RecursionError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not isinstance(obj.get("event_type"), str):
        return "no_event_type", None
    return None, obj


def typed_string(obj, key):
    v = obj.get(key)
    return v if isinstance(v, str) else None


def typed_int32(obj, key):
    v = obj.get(key)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32_MIN <= v <= INT32_MAX else None
