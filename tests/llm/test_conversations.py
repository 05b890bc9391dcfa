"""Conversation repair against a plain search for the cheapest edits."""

import hashlib
import heapq
import random

import pytest

from damdamin.llm.conversation_repair import audit_conversations, numbered_turns, repair_plans, repaired_turns
from damdamin.llm.turn_alignment import LETTERS, repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, place int"


def cheapest(roles, faults):
    """The least (cost, audit) over all ways to edit, by trying the cheapest first."""
    heap, seen, best = [(0, "", 0, "")], set(), None
    while heap and (best is None or heap[0][0] <= best[0]):
        cost, audit, i, last = state = heapq.heappop(heap)
        if state in seen:
            continue
        seen.add(state)
        if i == len(roles) and last in ("", "a"):
            best = min(best or (cost, audit), (cost, audit))
            continue
        if not audit.endswith("III"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, NEXT[last]))
        if i < len(roles):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if faults[i] not in "bd":
                cost += faults[i] == "t"
                heapq.heappush(heap, (cost + 2, audit + "R", i + 1, NEXT[last]))
                if roles[i] == NEXT[last] or (last == "" and roles[i] == "s"):
                    heapq.heappush(heap, (cost, audit + "K", i + 1, roles[i]))
    return best


@pytest.mark.parametrize("stretch", [32, 1, 3])
def test_repairs_are_the_cheapest_also_in_stretches(stretch):
    rng = random.Random(stretch)
    for _ in range(600):
        n = rng.randint(0, 7)
        roles = "".join(rng.choice("suuuaaao") for _ in range(n))
        faults = "".join(rng.choice("-----tbd") for _ in range(n))
        cost, edits = repair(roles, faults, stretch)
        assert (cost, "".join(edits).translate(LETTERS)) == cheapest(roles, faults)
        assert len(edits) == n


def test_conversations_are_audited_and_repaired(spark):
    # Made-up chats with deliberate faults; "place" clashes with a column used inside.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (4, "assistant", "Cut off in the")],
        3: [(None, None, None), (None, "user", " \n"), (7, "user", "Why?")],
        4: [(i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(700)],
    }
    rows = [(c, *turn, 0) for c, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in audit_conversations(turns).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][c] for c in names] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert [found[2][c] for c in names] == [3, 0, 1, 1, 1, 4, "KDK"]
    assert [found[3][c] for c in names] == [0, 2, 0, 0, 2, 8, "DDKI"]
    assert [found[4][c] for c in names] == [0, 0, 0, 0, 0, 0, "K" * 700]
    lines = {1: ["system:Be kind.", "user:Hi!", "assistant:Hello."], 3: ["user:Why?", "assistant:"],
             4: [f"{role}:{text}" for _, role, text in chats[4]]}
    for conv, expected in lines.items():
        assert found[conv]["repaired_sha256"] == hashlib.sha256("\n".join(expected).encode()).hexdigest()
    numbered = numbered_turns(turns)
    repaired = repaired_turns(numbered, repair_plans(numbered)).where("conv_id = 2").orderBy("place", "line")
    assert [(r["role"], r["text"]) for r in repaired.collect()] == [("user", "Hi!"), ("assistant", "Cut off in the")]


def test_no_conversations_give_no_rows(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
