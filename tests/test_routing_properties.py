"""Property test: log routing agrees with the brute-force reader on randomly
built record values (all made up here, many deliberately corrupted)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pyoracle
from gamelake.operators import routing
from gamelake.session import apply_json_settings
from gamelake.sources.tables import EVENT_LOG_SCHEMA

TYPES = st.one_of(st.sampled_from(["purchase_sword", "join_guild", "leave_guild", "earn_money", "spend_money",
                                   "default", "Purchase_Sword", " join_guild", "open_chest"]),
                  st.integers(), st.none())
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)
VALUES = st.one_of(st.none(), st.booleans(), TEXT, st.integers(min_value=-(2 ** 40), max_value=2 ** 40),
                   st.floats(allow_nan=False, allow_infinity=False), st.lists(st.integers(), max_size=2))
FIELDS = st.lists(st.tuples(st.sampled_from(["user_name", "sword_name", "guild_name", "amount", "Host",
                                             "User-Agent", "Accept", "event_type", "x"]), VALUES), max_size=5)
DAMAGE = st.sampled_from(["none", "none", "none", "trailing", "truncate", "array", "latin1", "null", "number"])


def _value(event_type, fields, damage):
    pairs = ([("event_type", event_type)] if event_type is not None else []) + fields
    text = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"
    if damage == "trailing":
        text += "}"
    elif damage == "truncate":
        text = text[:-1]
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "null":
        return None
    elif damage == "number":
        text = " 12 "
    data = text.encode("utf-8")
    if damage == "latin1":
        data += b"\xe9"
    return bytearray(data)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TYPES, FIELDS, DAMAGE), min_size=1, max_size=80))
def test_routing_matches_brute_force(spark, cases):
    apply_json_settings(spark)
    rows = [(None, _value(*case), "events", 0, i, None, 0) for i, case in enumerate(cases)]
    log = spark.createDataFrame(rows, EVENT_LOG_SCHEMA)
    got = {r.offset: r for r in routing.route_records(log).collect()}
    for _, value, _, _, offset, _, _ in rows:
        reason, obj = pyoracle.read_record(value)
        r = got[offset]
        if reason:
            assert (r.outcome, r.reason) == ("corrupt", reason), value
            continue
        family = {"purchase_sword": "sword_events", "join_guild": "guild_events", "leave_guild": "guild_events",
                  "earn_money": "money_events", "spend_money": "money_events"}.get(obj["event_type"], "unrouted")
        assert r.outcome == family and r.event_type == obj["event_type"], value
        assert (r.Accept, r.Host, r.user_agent, r.user_name) == tuple(
            pyoracle.typed_string(obj, k) for k in ("Accept", "Host", "User-Agent", "user_name")), value
        if family == "sword_events":
            assert r.sword_name == pyoracle.typed_string(obj, "sword_name"), value
        if family == "guild_events":
            assert r.guild_name == pyoracle.typed_string(obj, "guild_name"), value
        if family == "money_events":
            assert r.amount == pyoracle.typed_int32(obj, "amount"), value
