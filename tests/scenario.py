"""A hand-built request log covering every state branch, and its expected
outcomes.  All names and headers are made up for the tests."""

from __future__ import annotations

import datetime as dt

HEADERS = {"Host": "localhost:5000", "User-Agent": "fixture/1", "Accept": "*/*",
           "Content-Type": "application/json"}

# (seq, method, path, body)
ROWS = [
    (1, "GET", "/", None),
    (2, "POST", "/sword", '{"user_name":"ann","sword_name":"bigsword1"}'),
    (3, "POST", "/sword", '{"user_name":"ann","sword_name":"smallsword1"}'),
    (4, "POST", "/sword", '{"user_name":"ann","sword_name":"smallsword1"}'),
    (5, "POST", "/money", '{"user_name":"ann","amount":10}'),
    (6, "POST", "/money", '{"user_name":"ann","amount":3.5}'),
    (7, "DELETE", "/money", '{"user_name":"ann","amount":4}'),
    (8, "DELETE", "/money", '{"user_name":"ann","amount":5}'),
    (9, "DELETE", "/money", '{"user_name":"bob","amount":7}'),
    (10, "POST", "/money", '{"user_name":"cy","amount":"20"}'),
    (11, "DELETE", "/money", '{"user_name":"cy","amount":20}'),
    (12, "DELETE", "/money", '{"user_name":"cy","amount":1}'),
    (13, "PUT", "/guild", '{"user_name":"ann","guild_name":"guild1"}'),
    (14, "PUT", "/guild", '{"user_name":"ann","guild_name":"guild2"}'),
    (15, "PUT", "/guild", '{"user_name":"bob","guild_name":"guild1"}'),
    (16, "DELETE", "/guild", '{"user_name":"bob","guild_name":"guild1"}'),
    (17, "PUT", "/guild", '{"user_name":"cy","guild_name":"guild2"}'),
    (18, "DELETE", "/guild", '{"user_name":"cy","guild_name":"guild3"}'),
    (19, "POST", "/money", '{"user_name":"dee","amount":3000000000}'),
    (20, "POST", "/money", '{"user_name":"ann","amount":"3.5"}'),
    (21, "POST", "/sword", '{"user_name":"ann"}'),
    (22, "POST", "/sword", "{bad"),
    (23, "POST", "/guild", '{"user_name":"ann","guild_name":"guild1"}'),
    (24, "GET", "/user/eve", None),
]

EXPECTED_REJECTS = {20: "invalid_amount", 21: "missing_field", 22: "malformed_body", 23: "unknown_route"}

EXPECTED_STATUS = {
    "intended": {
        "ann": (["smallsword1", "smallsword1", "bigsword1"], "guild2", 4),
        "bob": ([], "", None),
        "cy": ([], "", 0),
        "dee": ([], None, 3000000000),
    },
    "literal": {
        "ann": (["smallsword1", "smallsword1", "bigsword1"], "guild2", -9),
        "bob": ([], "", 7),
        "cy": ([], "", 0),
        "dee": ([], None, 3000000000),
    },
}

EXPECTED_REFUSED = {"intended": {9, 12}, "literal": {8, 12}}
EXPECTED_ROSTER = {("guild1", "ann"), ("guild2", "ann"), ("guild2", "cy")}

START = dt.datetime(2026, 11, 2, 0, 0, tzinfo=dt.timezone.utc)


def request_rows(copies: tuple[int, ...] = ()):
    """Rows in the request-log schema; seqs in ``copies`` appear twice, and
    rows are listed in reverse so file order is not seq order."""
    out = []
    for seq, method, path, body in ROWS:
        row = (seq, START + dt.timedelta(minutes=seq), method, path, body, dict(HEADERS))
        out.append(row)
        if seq in copies:
            out.append(row)
    return out[::-1]


def requests_df(spark, copies: tuple[int, ...] = (2, 9, 16)):
    from gamelake.sources.tables import REQUESTS_SCHEMA
    return spark.createDataFrame(request_rows(copies), REQUESTS_SCHEMA)
