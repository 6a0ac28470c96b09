"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant; it may also be empty. The cheapest edits that
get there are found by depth-first branch and bound over one character per turn;
texts stay in their rows and never enter the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.shared import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # added to a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}

# What has been written so far: nothing, a system turn, a user turn, an assistant turn.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = ("u", "u", "a", "u")  # the role that may be written next, besides a first system turn
_COMPLETE = (0, 3)

EDITS = "array<struct<row_no:int,edit:string,role:string>>"
_EDITS = pa.list_(pa.struct([("row_no", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))


def _choices(mark: str | None, state: int) -> list[tuple[str, int, int, str | None, int]]:
    """Edits possible before or on a turn in ASCII order: edit, cost, rows used, role written, next state.

    ``mark`` is None after the last turn.
    """
    wanted = _WANTED[state]
    insert = (INSERT, COST[INSERT], 0, wanted, _AFTER[state, wanted])
    if mark is None:
        return [insert]
    found = [(DELETE, COST[DELETE], 1, None, state), insert]
    if mark != "x":
        extra = TRUNCATED_COST if mark.isupper() or mark == "!" else 0
        if (state, mark.lower()) in _AFTER:
            found.append((KEEP, COST[KEEP] + extra, 1, mark.lower(), _AFTER[state, mark.lower()]))
        found.append((REROLE, COST[REROLE] + extra, 1, wanted, _AFTER[state, wanted]))
    return found


def _suffix_bounds(marks: str) -> list[list[int]]:
    """For every turn and state, the least cost of finishing from there."""
    far = COST[INSERT] * 3
    bounds = [[0 if s in _COMPLETE else far for s in range(4)]]
    for mark in (None, *reversed(marks)):
        later = bounds[-1]
        here = list(later) if mark is None else [min(c + later[to] for _, c, used, _, to in _choices(mark, s) if used) for s in range(4)]
        for _ in range(2):  # two turns at most are inserted in one place
            here = [min(here[s], COST[INSERT] + here[_AFTER[s, _WANTED[s]]]) for s in range(4)]
        bounds.append(here)
    return bounds[:0:-1]


def cheapest_edits(marks: str) -> tuple[int, list[tuple[int | None, str, str | None]]]:
    """Cost and edits (turn number or None, edit, role initial) of the cheapest repair.

    ``marks`` has one character per turn: its role's initial (``?`` if not s, u
    or a), in upper case (``!``) if the turn is truncated, or ``x`` if it must go.
    Of equally cheap repairs the one whose edits read first in ASCII order wins.

    Prefixes are tried in ASCII order, so of two equally cheap prefixes that
    reach the same turn and state, the later one can be dropped.
    """
    bounds = _suffix_bounds(marks)
    best_cost, best = bounds[0][0], None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, 0, 0, None)]
    while stack:
        turn, state, cost, prefix = stack.pop()
        total = cost + bounds[turn][state]
        if total > best_cost or (best and total == best_cost) or cost >= reached.get((turn, state), cost + 1):
            continue
        reached[turn, state] = cost
        if turn == len(marks) and state in _COMPLETE:
            best_cost, best = cost, (prefix,)
            continue
        for edit, price, used, role, to in reversed(_choices(marks[turn] if turn < len(marks) else None, state)):
            stack.append((turn + used, to, cost + price, (prefix, turn if used else None, edit, role)))
    edits, link = [], best[0]
    while link:
        link, *edit = link
        edits.append(tuple(edit))
    return best_cost, edits[::-1]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with their number from 0 in order (row_no), first fault (null if none) and mark for the search.

    Turns follow by turn number, nulls first, then role and text. Null roles and
    texts count as empty. Faults, in this order: ``blank``; ``duplicate``, if an
    earlier turn has the same role and text; ``truncated``, if the text ends in
    none of ``.!?``. ``starts`` is true on the first row of each turn number and
    ``illegal`` if the role cannot follow the one before.
    """
    order = "partition by conv_id order by turn nulls first, role, text"
    cleaned = turns.selectExpr("conv_id", "cast(turn as bigint) as turn", "coalesce(role, '') as role", "coalesce(text, '') as text")
    numbered = cleaned.selectExpr(
        "*", f"row_number() over ({order}) - 1 as row_no",
        f"turn is not null and not turn <=> lag(turn) over ({order}) as starts",
        f"coalesce(concat(left(lag(role) over ({order}), 1), left(role, 1)) not in ('su', 'ua', 'au'), false) as illegal",
        "trim(trailing ' \\t\\n\\u000b\\f\\r' from text) as ending",
    )
    checked = numbered.selectExpr(
        "*",
        """case when ending = '' then 'blank'
            when row_no > min(row_no) over (partition by conv_id, role, text) then 'duplicate'
            when right(ending, 1) not in ('.', '!', '?') then 'truncated' end as fault""",
    )
    return checked.selectExpr(
        "conv_id", "row_no", "turn", "role", "text", "fault", "starts", "illegal",
        """case when fault in ('blank', 'duplicate') then 'x'
            when left(role, 1) in ('s', 'u', 'a') then if(fault <=> 'truncated', upper(left(role, 1)), left(role, 1))
            when fault <=> 'truncated' then '!' else '?' end as mark""",
    )


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: faults counted, cost, audit (one letter per edit) and the edits themselves.

    ``gaps`` counts the numbers missing between the lowest and the highest turn.
    """
    conversations = marked.groupBy("conv_id").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count_if(starts), 0) as gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.expr("array_join(transform(array_sort(collect_list(struct(row_no, mark))), t -> t.mark), '') as marks"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [cheapest_edits(m) for m in batch.column("marks").to_pylist()]
            edits = [[{"row_no": n, "edit": e, "role": ROLES.get(r)} for n, e, r in found] for _, found in plans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c for c, _ in plans], pa.int64()), pa.array(["".join(e for _, e, _ in found) for _, found in plans], pa.string()), pa.array(edits, _EDITS)],
                names=[*batch.schema.names[:-1], "cost", "audit", "edits"],
            )

    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return conversations.mapInArrow(search, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {counts}, audit string, edits {EDITS}")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place, role, text, edit.

    Inserted turns have an empty text; deleted ones are left out.
    """
    edits = plans.select("conv_id", F.posexplode("edits").alias("place", "step")).select("conv_id", "place", "step.*").where(F.col("edit") != DELETE)
    texts = marked.select("conv_id", "row_no", F.col("role").alias("old_role"), "text")
    return edits.join(texts, ["conv_id", "row_no"], "left").select(
        "conv_id", "place",
        F.when(F.col("edit") == KEEP, F.col("old_role")).otherwise(F.col("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit",
    )


def repair_digests(turns: DataFrame) -> DataFrame:
    """Per conversation its fault counts, cost, audit and the digest of its repaired turns."""
    marked = stored(marked_turns(turns), "marked_turns")
    plans = plan_repairs(marked)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    written = repaired_turns(marked, plans).groupBy("conv_id").agg(F.array_join(F.transform(lines, lambda t: t["line"]), "\n").alias("written"))
    return plans.drop("edits").join(written, "conv_id", "left").withColumn("repaired_sha256", F.sha2(F.coalesce("written", F.lit("")), 256)).drop("written")
