import heapq
import random

from gamelake.llm import turn_repair
from gamelake.llm.turn_repair import align, repair_conversations

NEXT = {"^": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(code, entry="^"):
    """For each end state the least (cost, audit), by a search over all edits."""
    heap, seen, found = [(0, "", 0, entry)], set(), {}
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(code):
            found[state] = cost, audit
        steps = [(3, "I", 0, x) for x in NEXT[state] if x != "s"]
        if i < len(code):
            c = code[i]
            steps += [(4, "D", 1, state)]
            steps += [(3 * c.isupper(), "K", 1, x) for x in NEXT[state] if c.lower() == x]
            steps += [(3 + 3 * c.isupper(), "R", 1, x) for x in NEXT[state] if c != "-" and x not in ("s", c.lower())]
        for more, edit, n, x in steps:
            heapq.heappush(heap, (cost + more, audit + edit, i + n, x))
    return found


def test_alignments_equal_an_exhaustive_search():
    pick = random.Random(3)
    for n in range(1500):
        code = "".join(pick.choices("uauauasxUASX-" if n % 2 else "ua-", k=n % 14))
        for entry in "^sua":
            got, wanted = align(code, entry), cheapest(code, entry)
            assert got.items() <= wanted.items() and wanted.keys() - got.keys() <= {"s"}, (code, entry)


def test_conversations_cut_into_many_runs(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "RUN", 5)
    pick = random.Random(4)
    roles = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
    # Made-up turns; a text is its number, so none repeats unless it is to.
    codes = {n: "".join(pick.choices("uauauauasxUA-", k=n * n)) for n in range(12)}
    rows = [(n, i, roles[c.lower()] if c != "-" else None, "" if c == "-" else f"{i}" + "." * c.islower(), "clash")
            for n, code in codes.items() for i, c in enumerate(code)] + [(None, 1, "user", "No conversation.", "clash")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    found = repair_conversations(turns.repartition(3))
    got = {r.conv_id: (r.cost, r.audit) for r in found.conversations.collect()}
    assert got == {n: min(v for k, v in cheapest(code).items() if k in "^a") for n, code in codes.items() if code}
    repaired = {}
    for r in found.turns.orderBy("conv_id", "row", "step").collect():
        repaired.setdefault(r.conv_id, []).append(r.role[0])
    for n, letters in repaired.items():
        told = "".join(letters)
        assert told.removeprefix("s") == "ua" * (len(told) // 2) and len(told) == len(got[n][1].replace("D", ""))
    assert repair_conversations(turns.limit(0)).conversations.count() == 0


def test_faults_nulls_and_repeats(spark):
    # Made-up turns.
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", None), (1, 5, "user", "Hi."), (1, 6, None, "So"), (1, 6, None, "So"), (2, None, None, None)]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: tuple(r)[1:] for r in found.conversations.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert got == {1: (2, 1, 2, 1, 2, 18, "KDDRD"), 2: (0, 1, 0, 0, 0, 4, "D")}
