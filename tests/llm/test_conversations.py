"""Repairing conversations, against a search through all edits."""

from __future__ import annotations

import heapq
import random
import re

from fleetlake.llm.conversations import BLANK, DUPLICATE, TRUNCATED, find_faults, repair, repair_conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?")
UNFINISHED = re.compile(r"(s?(ua)*u?)?")


def search(turns):
    """The cheapest edits whose roles are well-formed, the least letters first, by trying them in order."""
    faults = find_faults(turns)
    queue = [(0, "", 0, "", ())]
    best = None
    while queue:
        cost, letters, at, roles, kept = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        if at == len(turns) and WELL_FORMED.fullmatch(roles) and (best is None or (cost, letters) < best[:2]):
            best = cost, letters, kept
        if len(letters) < 2 * len(turns) + 2:
            options = [(3, "I", 0, r, (name, "")) for r, name in (("u", "user"), ("a", "assistant"))]
            if at < len(turns):
                role, text = turns[at]
                options.append((4, "D", 1, "", None))
                if faults[at] not in (BLANK, DUPLICATE):
                    more = 3 * (faults[at] == TRUNCATED)
                    options.append((more, "K", 1, role[:1] or "?", (role, text)))
                    options += [(3 + more, "R", 1, r, (name, text)) for r, name in (("u", "user"), ("a", "assistant"))]
            for price, letter, step, role, row in options:
                if UNFINISHED.fullmatch(roles + role):
                    new = cost + price, letters + letter, at + step, roles + role, kept + ((row,) if row else ())
                    heapq.heappush(queue, new)
    return best


def test_equals_a_search_through_all_edits():
    draw = random.Random(2)
    # Made-up turns: few roles and texts, so that faults and ties are frequent.
    texts = ["Yes.", "No!", "well", "  ", "", "Why? \n", "so, "]
    for _ in range(300):
        turns = [(draw.choice(["user", "assistant", "system", "tool", " "]), draw.choice(texts)) for _ in range(draw.randint(0, 4))]
        found = repair(turns)
        cost, letters, kept = search(turns)
        assert (found["cost"], found["audit"]) == (cost, letters), turns
        assert [(t["role"], t["text"]) for t in found["repaired"]] == list(kept), turns


def test_long_conversation():
    turns = [(("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    assert repair(turns)["audit"] == "K" * 3000
    assert repair(turns[:-1])["audit"] == "K" * 2999 + "I"


def test_table_with_odd_rows(spark):
    rows = [
        (1, 3, "assistant", "Fine.", "x"), (1, 1, "user", "How are you?", "x"), (1, None, "system", "Be kind.", "x"),
        (2, 1, "user", "Hi.", "x"), (2, 1, "user", "Hi.", "x"), (2, 9, None, None, "x"),
        (None, None, "assistant", "Alone!", "x"),
    ]  # made up for this test
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    found = {row["conv_id"]: row for row in repair_conversations(frame).collect()}
    assert (found[1]["gaps"], found[1]["cost"], found[1]["audit"]) == (1, 0, "KKK")
    assert (found[2]["gaps"], found[2]["duplicate"], found[2]["blank"], found[2]["illegal"]) == (7, 1, 1, 2)
    assert (found[2]["audit"], found[2]["cost"]) == ("KDDI", 11)
    assert (found[None]["cost"], found[None]["audit"]) == (3, "IK")
    assert repair_conversations(frame.limit(0)).collect() == []
