"""Bucketed sequence lookups give the same answer for every bucket width,
including widths so small that nearly every row starts a bucket."""

import random

import pytest

from conftest import data_dir
from gamelake.operators import log_audit, sequence


def _rows(seed, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        seq = i * 7 + rng.randrange(5)
        out.append((rng.choice("abc"), seq, rng.choice([None, None, "x", "y", ""])))
    return out


@pytest.mark.parametrize("width", [1, 3, 50, 10_000])
def test_last_before_and_neighbours(spark, width):
    rows = _rows(width)
    df = spark.createDataFrame(rows, "k STRING, seq BIGINT, v STRING")
    got_last = {(r.k, r.seq): r.before for r in sequence.last_before(df, ["k"], "seq", "v", "before", width).collect()}
    got_prev = {(r.k, r.seq): (r.p_seq, r.p_v)
                for r in sequence.neighbour(df, ["k"], "seq", ["v"], "p_", "previous", width).collect()}
    got_next = {(r.k, r.seq): (r.n_seq, r.n_v)
                for r in sequence.neighbour(df, ["k"], "seq", ["v"], "n_", "next", width).collect()}
    by_key = {}
    for k, seq, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((seq, v))
    for k, items in by_key.items():
        last = None
        for i, (seq, v) in enumerate(items):
            assert got_last[(k, seq)] == last
            if v is not None:
                last = v
            assert got_prev[(k, seq)] == (items[i - 1] if i else (None, None))
            assert got_next[(k, seq)] == (items[i + 1] if i + 1 < len(items) else (None, None))


def test_log_audits_independent_of_bucket(spark):
    log = spark.read.parquet(data_dir("odd") + "/event_log.parquet")
    for bucket in (1, 7, 1 << 40):
        retries = sorted(tuple(r) for r in log_audit.retry_duplicates(log, bucket).collect())
        late = sorted(tuple(r) for r in log_audit.late_records(log, 600_000_000, bucket).collect())
        if bucket == 1:
            want_retries, want_late = retries, late
        assert retries == want_retries and late == want_late
    assert want_retries and want_late
