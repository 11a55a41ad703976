"""Repair of broken conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user and an assistant turn. Turns
may be kept, given the other role, or deleted; blank and repeated turns must go, and keeping one that
breaks off costs extra. Which edits are cheapest is a shortest path whose weights are single integers:
their high digits are the cost, and below it every turn has a digit of its own for its edit. Digits
not yet reached are zero. So the plain minimum of two weights settles costs and, among equal costs,
the alphabetical order of the edits.

Turns are never made up. An inserted turn would cost 5, but deleting the turn that it completes, and a
system turn left alone, costs 4 at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Digits of the edits, in alphabetical order.
DELETE, KEEP, REROLE = 1, 2, 3
EDITS = " DKR"
COST = {DELETE: 2, KEEP: 0, REROLE: 1}
CUT_COST = 5
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: from each place in the pattern, the next roles and the places that they lead to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: (("s", SYSTEM), ("u", USER)), SYSTEM: (("u", USER),), USER: (("a", ASSISTANT),), ASSISTANT: (("u", USER),)}
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"
#: Turns with digits in one weight; of the turns before them only the rank of their edits is kept.
BLOCK = 256


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost and its edits, a letter for each turn. A turn is the first letter of its role
    and its fault: blank, duplicate, truncated or none (empty)."""
    best, before = {NOTHING: 0}, [("", None)]
    for start in range(0, len(turns), BLOCK):
        block = turns[start : start + BLOCK]
        rank = 1 << 2 * len(block)
        one = rank << 2
        digit = rank
        for initial, fault in block:
            digit >>= 2
            after = {place: weight + COST[DELETE] * one + DELETE * digit for place, weight in best.items()}
            if fault in ("", "truncated"):
                extra = CUT_COST * one if fault else 0
                for place, weight in best.items():
                    for role, to in NEXT[place]:
                        if initial == role or role in ROLES:
                            edit = KEEP if initial == role else REROLE
                            reached = weight + extra + COST[edit] * one + edit * digit
                            after[to] = min(after.get(to, reached), reached)
            best = after
        paths = sorted({weight % one for weight in best.values()})
        letters = lambda path: "".join(EDITS[path >> 2 * i & 3] for i in reversed(range(len(block))))
        width = 2 * min(BLOCK, max(0, len(turns) - start - BLOCK))
        best = {place: ((weight // one << 2) + paths.index(weight % one)) << width for place, weight in best.items()}
        before = [(letters(path), before[path // rank]) for path in paths]
    weight = min(best[place] for place in (NOTHING, ASSISTANT) if place in best)
    cost, path = (weight >> 2, before[weight & 3]) if turns else (0, None)
    parts = []
    while path:
        parts.append(path[0])
        path = path[1]
    return cost, "".join(reversed(parts))


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate (of an earlier turn), truncated (without
    an end mark) or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def repaired(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    out, last = [], ""
    for (role, text), edit in zip(turns, edits, strict=True):
        if edit != "D":
            last = role[:1] if edit == "K" else "a" if last == "u" else "u"
            out.append({"role": role if edit == "K" else ROLES[last], "text": text})
    return out


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: its id, faults, the cheapest edits and the repaired turns.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and
    truncated count turns by their first fault, illegal the neighbours whose roles can't follow each
    other. audit has a letter for each turn: K keep, R other role, D delete. Turns are ordered by
    number (null first), role and text. Null roles and texts are empty. Rows without an id form one
    conversation. Other columns are left out. A conversation is one value of the result, so it has to
    fit in a row.
    """
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    whole = conversations.groupBy(F.col(id_col).alias(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("__turns"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = whole.select(id_col, *(F.lit(0).cast("long").alias(c) for c in counts), F.lit("").alias("audit"), F.lit(None).cast("array<struct<role:string,text:string>>").alias("repaired")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in batch.column(1):
                found = found.as_py()
                numbers = {t["turn"] for t in found} - {None}
                turns = [(t["role"], t["text"]) for t in found]
                wrong, initials = faults(turns), [role[:1] for role, _ in turns]
                cost, audit = cheapest_edits(list(zip(initials, wrong, strict=True)))
                rows.append((
                    max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(wrong.count(f) for f in counts[1:4]),
                    sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, audit, repaired(turns, audit),
                ))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string()), pa.array(columns[7], kind)], names=schema.names)

    return whole.mapInArrow(run, schema)
