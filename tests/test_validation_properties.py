"""Property test: request validation agrees with the brute-force version on
randomly built bodies (all made up here, many deliberately malformed)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pyoracle
from gamelake.operators import requests as rq
from gamelake.session import apply_json_settings

KEYS = ["user_name", "sword_name", "guild_name", "amount", "extra", "User_Name"]
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
SCALARS = st.one_of(
    st.none(), st.booleans(), TEXT,
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["10", " 10 ", "+7", "-3", "3.5", "1e2", "", "12abc", "\t42\n"]))
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3), max_leaves=4)
PAIRS = st.lists(st.tuples(st.sampled_from(KEYS), VALUES), max_size=6)
ROUTES = st.sampled_from([("POST", "/sword"), ("POST", "/money"), ("DELETE", "/money"), ("PUT", "/guild"),
                          ("DELETE", "/guild"), ("GET", "/"), ("GET", "/user/x")])
DAMAGE = st.sampled_from(["none", "none", "none", "trailing", "truncate", "array", "spaces"])


def _body(pairs, damage):
    text = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"
    if damage == "trailing":
        return text + " x"
    if damage == "truncate":
        return text[: max(0, len(text) - 2)]
    if damage == "array":
        return "[" + text + "]"
    if damage == "spaces":
        return "\n  " + text + " \t"
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ROUTES, PAIRS, DAMAGE), min_size=1, max_size=80))
def test_validation_matches_brute_force(spark, cases):
    apply_json_settings(spark)
    rows = [(i, None, m, p, _body(pairs, damage), {}) for i, ((m, p), pairs, damage) in enumerate(cases)]
    df = spark.createDataFrame(rows, "seq BIGINT, ts TIMESTAMP, method STRING, path STRING, body STRING, "
                                     "headers MAP<STRING,STRING>")
    got = {r.seq: (r.action, r.user_name, r.sword_name, r.guild_name, r.amount, r.reason)
           for r in rq.assess_requests(df).collect()}
    for seq, _, method, path, body, _ in rows:
        assert got[seq] == pyoracle.assess(method, path, body), body
