"""Conversation repair against a search of all edit sequences; all turns are made up for the tests."""

import heapq
import itertools
import random
import re

from lotdesk.llm import conversation_repair as repair


def brute_force(marks):
    """Cheapest edits by trying them in order of cost, then ASCII order."""
    heap, legal = [(0, "", 0, "")], re.compile("(s?(ua)+)?")
    while heap:
        cost, audit, turn, roles = heapq.heappop(heap)
        if turn == len(marks) and legal.fullmatch(roles):
            return cost, audit, roles
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", turn, roles + role))
        if turn == len(marks):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", turn + 1, roles))
        if marks[turn] != "x":
            extra = 5 if marks[turn] in "SUA!" else 0
            heapq.heappush(heap, (cost + extra, audit + "K", turn + 1, roles + marks[turn].lower()))
            for role in "ua":
                heapq.heappush(heap, (cost + extra + 1, audit + "R", turn + 1, roles + role))


def test_edits_equal_a_search_in_order_of_cost():
    every = ["".join(m) for n in range(4) for m in itertools.product("suaSUA?!x", repeat=n)]
    chance = random.Random(6)
    longer = ["".join(chance.choices("suauauaSUA?!x", k=chance.randint(4, 9))) for _ in range(400)]
    for marks in every + longer:
        cost, edits = repair.cheapest_edits(marks)
        assert (cost, "".join(e for _, e, _ in edits), "".join(role or "" for _, _, role in edits)) == brute_force(marks), marks
        assert [n for n, e, _ in edits if e != "I"] == list(range(len(marks)))


def test_a_very_long_conversation_is_searched_in_proportion():
    marks = "s" + "ua" * 50_000 + "xuA" * 50_000
    cost, edits = repair.cheapest_edits(marks)
    # Of every two endings "xuA xuA" the second user turn becomes the reply to the first.
    assert cost == 9 * 25_000 and len(edits) == len(marks)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "and then "), (1, 6, "assistant", " \t\n"),
        (2, None, "system", "Be kind."), (2, 1, "assistant", "Yes?"), (3, None, None, None), (4, 1, "User", "x."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, fault string")
    marked = repair.marked_turns(turns)
    plans = repair.plan_repairs(marked)
    found = {r["conv_id"]: r for r in plans.collect()}
    assert [found[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 1, 1, 6, "KKDDD"]
    assert [found[2][c] for c in ("gaps", "cost", "audit")] == [0, 1, "RK"]
    assert [found[3][c] for c in ("gaps", "blank", "cost", "audit")] == [0, 1, 2, "D"]
    assert found[4]["audit"] == "D"
    kept = [(r["conv_id"], r["role"], r["text"], r["edit"]) for r in repair.repaired_turns(marked, plans).orderBy("conv_id", "place").collect()]
    assert kept == [
        (1, "user", "Hello there.", "K"), (1, "assistant", "Hi!", "K"), (2, "user", "Be kind.", "R"), (2, "assistant", "Yes?", "K"),
    ]
    assert repair.repair_digests(turns).count() == 4 and repair.repair_digests(turns.limit(0)).count() == 0
