"""Repair of conversations whose turns were lost, repeated, emptied or cut off.

A sound conversation follows the grammar ``(system? (user assistant)+)?``.  Each
conversation is aligned with the alternating strings of every length that could
be cheapest, as in Wagner and Fischer's edit distance.  A first repair found
turn by turn bounds the cost, and with it the band of the table that counts
(Ukkonen).  Of equally cheap repairs, the one whose audit comes first wins.

Turns are aligned in runs of bounded length.  Most runs hold a whole
conversation.  Where one is cut, its runs are aligned for every state in which
they may begin and end, and then joined, which gives the same repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import staged

RUN = 512                  # turns aligned at once
REMEMBERED = 100_000       # alignments kept by a task
BLANKS = " \t\n\x0b\x0c\r"
REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
NO = 1 << 40
RUN_SCHEMA = ("conv_id long, at long, whole boolean, code string, initials string, "
              "options array<struct<entry: string, end: string, cost: long, audit: string>>")

# A turn's code: its role's initial, a capital if its text is cut off; x for
# other roles; - if it is blank or a repeat and must go.  States are the last
# letter given out, or ^ before any.


class Repaired(NamedTuple):
    conversations: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame          # conv_id, row, step, edit, role, text: repaired turns in order of row and step


def _other(letter: str) -> str:
    return "u" if letter == "a" else "a"


def _table(code: str, end: str) -> list[np.ndarray]:
    """Costs beyond those no repair avoids, of turning ``code[i:]`` into the
    last r letters of an alternating string that ends in ``end``."""
    free = [c for c in code if c != "-"]
    # Insert what is missing before a turn, give odd roles the letter due: never dearer than needed by much.
    bound, last = 2 * INSERT, None
    for c in map(str.lower, free):
        bound += (c not in "ua" or c == last) * INSERT
        last = c if c in "ua" else None if last is None else _other(last)
    drop = 1 if any(c.isupper() for c in free) else DELETE
    width = len(free) + bound // INSERT + 1
    r = np.arange(width + 1)
    rows = [INSERT * r]
    for c in reversed(code):
        after = rows[-1]
        if c == "-":
            rows.append(after)
            continue
        left = sum(x != "-" for x in code[len(code) - len(rows):])
        row = after + (DELETE - TRUNCATED if c.isupper() else DELETE)
        odd, even = ((REROLE * (c.lower() != letter)) for letter in (end, _other(end)))
        row[1:] = np.minimum(row[1:], after[:-1] + np.where(r[1:] % 2, odd, even))
        row[(r > left + bound // INSERT) | (r < left - bound // drop)] = NO
        row = np.minimum.accumulate(row - INSERT * r) + INSERT * r
        rows.append(np.minimum(row, NO))
    return rows[::-1]


def _audit(code: str, at: int, length: int, end: str, table: list[np.ndarray]) -> str:
    """The first audit, by letters, of the cheapest repairs of ``code[at:]``."""
    audit = []
    while at < len(code) or length:
        cost, c = table[at][length], code[at] if at < len(code) else None
        letter = end if length % 2 else _other(end)
        if c == "-" or c and table[at + 1][length] + (DELETE - TRUNCATED if c.isupper() else DELETE) == cost:
            audit.append("D")
            at += 1
        elif length and table[at][length - 1] + INSERT == cost:
            audit.append("I")
            length -= 1
        else:
            audit.append("K" if c.lower() == letter else "R")
            at, length = at + 1, length - 1
    return "".join(audit)


def align(code: str, entry: str) -> dict[str, tuple[int, str]]:
    """For each state after these turns: the least cost and its first audit."""
    drops = np.cumsum([0, *(0 if c == "-" else DELETE - TRUNCATED if c.isupper() else DELETE for c in code)])
    base = sum(DELETE if c == "-" else TRUNCATED * c.isupper() for c in code)
    found: dict[str, tuple[int, str]] = {entry: (int(drops[-1]), "D" * len(code))}
    starts = [(0, "", 0, entry)]
    if entry == "^":
        for i, c in enumerate(code):
            if c in "sS":
                lead = "D" * i + "K"
                starts.append((i + 1, lead, int(drops[i]), "s"))
                found["s"] = min(found.get("s", (NO, "")), (int(drops[-1] - drops[i + 1] + drops[i]), lead + "D" * (len(code) - i - 1)))
    for end in "ua":
        table = _table(code, end)
        options = []
        for at, lead, cost, state in starts:
            first = "a" if state == "u" else "u"
            lengths = np.arange(1 if first == end else 2, len(table[0]), 2)
            costs = table[at][lengths] + cost
            options += [(int(c), at, lead, int(n)) for n, c in zip(lengths, costs) if c < NO and c == costs.min()]
        least = min((o[0] for o in options), default=NO)
        for cost, at, lead, length in options:
            if cost == least:
                found[end] = min(found.get(end, (NO, "")), (cost, lead + _audit(code, at, length, end, table)))
    return {state: (cost + base, audit) for state, (cost, audit) in found.items()}


def _aligned_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of turns with their options, from rows (block, conv_id, at, code, initial) in order."""
    known: dict[tuple[str, str], dict] = {}

    def options(code: str, whole: bool) -> list[dict]:
        found = []
        for entry in "^" if whole else "^sua":
            if (code, entry) not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[code, entry] = align(code, entry)
            ends = known[code, entry]
            if whole:
                ends = {"a": min(ends[e] for e in "^a" if e in ends)}
            found += [{"entry": entry, "end": e, "cost": c, "audit": a} for e, (c, a) in ends.items()]
        return found

    held = None
    for batch in (*batches, None):
        table = None if batch is None else pa.Table.from_batches([batch])
        if held is not None:
            table = held if table is None else pa.concat_tables([held, table])
        if table is None or not table.num_rows:
            continue
        block, conv, at = (table.column(i).to_numpy() for i in range(3))
        new_block = np.append(True, block[1:] != block[:-1])
        starts = np.flatnonzero(new_block | np.append(True, conv[1:] != conv[:-1]))
        if batch is not None:  # the last block may go on in the next batch
            held = table.slice(int(np.flatnonzero(new_block)[-1]))
            starts = starts[starts < table.num_rows - held.num_rows]
        last = table.num_rows - (held.num_rows if batch is not None else 0)
        codes, initials = ("".join(table.column(i).to_pylist()) for i in (3, 4))
        ends = np.append(starts[1:], last)
        whole = ~new_block[starts] & ~np.append(new_block, True)[ends]
        runs = [(codes[a:b], initials[a:b]) for a, b in zip(starts.tolist(), ends.tolist())] if len(starts) else []
        if runs:
            yield pa.RecordBatch.from_pydict({
                "conv_id": conv[starts], "at": at[starts], "whole": pa.array(whole), "code": [c for c, _ in runs], "initials": [i for _, i in runs],
                "options": pa.array([options(c, w) for (c, _), w in zip(runs, whole.tolist())],
                                    pa.list_(pa.struct([("entry", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])))})


def _joined_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """The cheapest way through the runs of one conversation: a row per run with its entry and audit."""
    runs = runs.sort_values("at")
    best: dict[str, tuple[int, str, tuple | None]] = {"^": (0, "", None)}  # cost, audit, way back
    for options in runs["options"]:
        now: dict[str, tuple[int, str, tuple | None]] = {}
        for o in options:
            if o["entry"] in best:
                cost, audit, back = best[o["entry"]]
                way = (cost + o["cost"], audit + o["audit"], (o["entry"], o["audit"], back))
                if o["end"] not in now or way[:2] < now[o["end"]][:2]:
                    now[o["end"]] = way
        best = now
    cost, _, back = min((best[e] for e in "^a" if e in best), key=lambda way: way[:2])
    chosen = []
    while back:
        chosen.append(back[:2])
        back = back[2]
    entries, audits = zip(*reversed(chosen))
    return runs[["conv_id", "at", "code", "initials"]].assign(entry=entries, audit=audits, cost=[cost] + [0] * (len(runs) - 1))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per turn: at, edit, its new role's initial, and those of turns inserted before and after it."""
    for batch in batches:
        rows = []
        for run in batch.to_pylist():
            state, before, at = run["entry"], "", run["at"]
            for edit in run["audit"]:
                due = "a" if state == "u" else "u"
                if edit == "I":
                    before, state = before + due, due
                    continue
                code = run["code"][at - run["at"]].lower()
                if edit != "D":
                    state = due if edit == "R" else code
                rows.append([at, edit, state, before, ""])
                before, at = "", at + 1
            rows[-1][4] = before
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["at", "edit", "letter", "before", "after"])


def repair_conversations(turns: DataFrame) -> Repaired:
    """The cheapest repair of every conversation, given as rows (conv_id, turn, role, text).

    Edits: K keeps a turn; R (cost 3) makes it the user's or the assistant's;
    D (4) deletes it, as must happen to blank turns and repeats; I (3) inserts
    an empty turn of either.  A text that stays without closing mark costs 3.

    ``gaps`` counts numbers missing between the first and last turn; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, and
    ``illegal`` neighbours whose roles don't follow the grammar.

    Turns are taken by ``turn``, null first, then by role and text.  A null
    role or text reads as one blank.  Rows without a conv_id belong to no
    conversation and are left out, and other columns are not looked at.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
            .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
            .withColumn("at", F.monotonically_increasing_id()))
    rows = staged(rows, "turns")
    said = F.rtrim("text", F.lit(BLANKS))
    marked = rows.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), (said == "").alias("blank"),
                         (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("cut"), F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"))
    firsts = marked.groupBy("conv_id", "a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("cut"), "truncated"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    marked = marked.join(firsts, ["conv_id", "a", "b"], "left").withColumn("fault", fault).select(
        "conv_id", "turn", "at", "fault", known.alias("initial"))
    marked = staged(marked.withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
                                      .otherwise(F.col("initial"))), "faults")

    blocks = marked.select(F.floor(F.col("at") / RUN).alias("block"), "conv_id", "at", "code", "initial")
    runs = staged(blocks.repartition("block").sortWithinPartitions("at").mapInArrow(_aligned_runs, RUN_SCHEMA), "runs")
    whole = runs.where("whole").select("conv_id", "at", "code", "initials", F.lit("^").alias("entry"), F.col("options")[0]["audit"].alias("audit"),
                                       F.col("options")[0]["cost"].alias("cost"))
    joined = runs.where("not whole").groupBy("conv_id").applyInPandas(
        _joined_runs, "conv_id long, at long, code string, initials string, entry string, audit string, cost long")
    chosen = staged(whole.unionByName(joined), "repairs")

    in_order = F.sort_array(F.collect_list(F.struct("at", "audit", "initials")))
    repairs = chosen.groupBy("conv_id").agg(F.sum("cost").alias("cost"), in_order.alias("runs")).select(
        "conv_id", "cost", F.array_join("runs.audit", "").alias("audit"), F.array_join("runs.initials", "").alias("initials"))
    legal = F.regexp_count("initials", F.lit("(?:s(?=u)|u(?=a)|a(?=u))"))
    repairs = repairs.select("conv_id", "cost", "audit", (F.length("initials") - 1 - legal).cast("long").alias("illegal"))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))

    edits = chosen.select("at", "code", "entry", "audit").mapInArrow(_edits, "at long, edit string, letter string, before string, after string")
    named = lambda letter: F.when(letter == "u", "user").otherwise("assistant")
    turn = lambda edit, role, text: F.struct(edit.alias("edit"), role.alias("role"), text.alias("text"))
    added = lambda letters: F.transform(F.filter(F.split(letters, ""), lambda c: c != ""), lambda c: turn(F.lit("I"), named(c), F.lit("")))
    own = F.when(F.col("edit") == "D", F.array().cast("array<struct<edit: string, role: string, text: string>>")).otherwise(
        F.array(turn(F.col("edit"), F.when(F.col("edit") == "K", F.col("role")).otherwise(named(F.col("letter"))), F.col("text"))))
    steps = F.posexplode(F.concat(added(F.col("before")), own, added(F.col("after")))).alias("step", "new")
    repaired = rows.join(edits, "at").select("conv_id", F.col("at").alias("row"), steps).select("conv_id", "row", "step", "new.*")
    return Repaired(faults.join(repairs, "conv_id"), repaired)
