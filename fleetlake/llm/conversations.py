"""Repair the turn structure of conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, given another role, deleted or inserted;
the cheapest edits are found by dynamic programming over the turns.

Every partial solution is one integer.  Its high digits are the cost, its low digits spell the edits'
letters from left to right, padded with zeros to a fixed width.  The smaller integer is then the
cheaper solution and, of equally cheap ones, the one whose letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; keeping a turn is free
LETTERS = "DIKR"  # delete, insert, keep, role changed: in alphabetic order, numbered from 1
BITS = 3
ROLES = {"u": "user", "a": "assistant"}

# What has been written so far, by its last role, and what each next role leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
FOLLOWING = {"su", "ua", "au"}

RESULT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def find_faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn (role, text): blank, seen before, or without a closing mark."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        if not text:
            faults.append(BLANK)
        elif turn in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(SOUND if text[-1] in ENDINGS else TRUNCATED)
        seen.add(turn)
    return faults


@lru_cache(maxsize=10_000)
def cheapest_edits(initials: tuple[str, ...], faults: tuple[int, ...]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost, and the edits in order: each one's letter and the initial of the role it leaves.

    ``initials`` are those of the turns' roles.  Blank and repeated turns must be deleted.
    """
    width = BITS * (2 * len(initials) + 2)
    letters = (1 << width) - 1
    never = (8 * len(initials) + 16) << width

    def step(cost: int, letter: str, rest: int) -> int:
        """An edit before the solution ``rest``, whose letters move right by one place."""
        digit = LETTERS.index(letter) + 1
        return (((rest >> width) + cost) << width) | digit << (width - BITS) | (rest & letters) >> BITS

    def with_inserts(best: list[tuple]) -> list[tuple]:
        """Allow for turns inserted here; two of them only after nothing or a system turn."""
        after_user = min(best[USER], (step(INSERT, "I", best[ASSISTANT][0]), "I", "a", ASSISTANT), key=lambda b: b[0])
        out = [None, None, after_user, None]
        for state, rest in ((ASSISTANT, best[USER]), (NOTHING, after_user), (SYSTEM, after_user)):
            out[state] = min(best[state], (step(INSERT, "I", rest[0]), "I", "u", USER), key=lambda b: b[0])
        return out

    end = [(0 if state in (NOTHING, ASSISTANT) else never, None, None, None) for state in range(4)]
    table = [with_inserts(end)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after, best = table[-1], []
        for state in range(4):
            options = [(step(DELETE, "D", after[state][0]), "D", None, state)]
            if fault in (SOUND, TRUNCATED):
                extra = UNFINISHED if fault == TRUNCATED else 0
                for letter, cost, role in (("K", 0, initial), ("R", RELABEL, "u"), ("R", RELABEL, "a")):
                    if (state, role) in NEXT:
                        then = NEXT[state, role]
                        options.append((step(cost + extra, letter, after[then][0]), letter, role, then))
            best.append(min(options, key=lambda b: b[0]))
        table.append(with_inserts(best))

    edits, state, at = [], NOTHING, len(table) - 1
    total = table[at][state][0] >> width
    while True:
        _, letter, role, state = table[at][state]
        if letter is None:
            return total, edits
        edits.append((letter, role))
        at -= letter != "I"


def repair(turns: list[tuple[str, str]]) -> dict:
    """One conversation's faults, the cheapest edits and the turns they leave."""
    faults = find_faults(turns)
    initials = tuple(role[:1] for role, _ in turns)
    cost, edits = cheapest_edits(initials, tuple(faults))
    repaired, left = [], iter(turns)
    for letter, role in edits:
        old = ("", "") if letter == "I" else next(left)
        if letter != "D":
            repaired.append({"role": old[0] if letter == "K" else ROLES[role], "text": old[1]})
    return {
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in FOLLOWING for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(letter for letter, _ in edits),
        "repaired": repaired,
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair each conversation of a table of turns: conv_id, turn, role, text.

    Returns one row for each conv_id: ``gaps`` (turn numbers missing between the first and the last), how many
    turns are ``blank``, ``duplicate`` and ``truncated`` (each by its first fault), ``illegal`` (neighbours
    whose roles can't follow each other), ``cost`` and ``audit`` of the cheapest edits, and
    the ``repaired`` turns.

    Turns are taken by number, those without one first, and equal numbers by role and text.  A null role or
    text is one space; a null conv_id is a conversation too.  A role is known by its first letter, and an
    empty or other role has to be changed.  A conversation is handled whole, by one task.
    """
    filled = turns.select(
        "conv_id", "turn", *[F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    )
    # Counting the distinct numbers by a set keeps this one shuffle; nulls are not in it.
    missing = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    whole = filled.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
    )

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            columns = {name: [row[name] for row in found] for name in names}
            arrays = [pa.array(columns[name], kinds[name]) for name in names]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *arrays], ["conv_id", "gaps", *names])

    long = pa.int64()
    kinds = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), long)
    kinds |= {"audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
    names = list(kinds)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(repair_all, f"conv_id {kind}, gaps long, {RESULT}")
