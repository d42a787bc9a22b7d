"""Removing passages that earlier documents hold, against a comparison of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlake.llm.repeats import remove_repeats
from fleetlake.llm.suffixes import sort_suffixes

WORDS = ["alpha", "be", "gamma", "déjà", "x", "omega", "1234", "---"]
LAST = 2**63 - 1


def cut_by_hand(docs, length):
    """The same rule with a table of every string of ``length`` bytes."""
    bodies = [(doc, LAST if doc is None else doc, (text or "").encode()) for doc, text in docs]
    first = {}
    for _, rank, body in bodies:
        for at in range(len(body) - length + 1):
            string = body[at : at + length]
            first[string] = min(first.get(string, LAST), rank)
    rows = []
    for doc, rank, body in bodies:
        gone = [False] * len(body)
        for at in range(len(body) - length + 1):
            if first[body[at : at + length]] < rank:
                gone[at : at + length] = [True] * length
        spans = sum(here and not before for here, before in zip(gone, [False, *gone]))
        rows.append((doc, len(body), sum(gone), spans, bytes(b for b, out in zip(body, gone) if not out)))
    return rows


def made_up_docs():
    """Random texts that share passages, and odd rows: no text, no id, ids used twice, runs of one letter."""
    draw = random.Random(5)
    words = lambda least, most: " ".join(draw.choices(WORDS, k=draw.randint(least, most)))
    passages = [words(8, 40) for _ in range(12)]
    docs = [
        (doc, " ".join(draw.choice(passages) if draw.random() < 0.5 else words(1, 30) for _ in range(draw.randint(0, 5))))
        for doc in range(200)
    ]
    docs += [(1000, None), (1001, ""), (1002, "a" * 400), (1003, "a" * 60), (1004, "ab" * 300), (1005, "ba" * 100)]
    docs += [(None, "a" * 70), (None, passages[0] * 2), (5, passages[1] * 3), (5, passages[2]), (5, passages[2])]
    draw.shuffle(docs)
    return docs


@pytest.mark.parametrize(("length", "crowded"), [(50, 20_000), (50, 3), (12, 20_000)])
def test_equals_a_comparison_of_all_strings(spark, length, crowded):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, spans string")
    found = [(*row[:4], bytes(row[4])) for row in remove_repeats(frame, length, crowded=crowded).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(found, key=order) == sorted(cut_by_hand(docs, length), key=order)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_sort_as_their_bytes():
    draw = np.random.default_rng(3)
    data = draw.integers(97, 99, 3000).astype(np.uint8)
    start, group = draw.permutation(2900), draw.integers(0, 3, 2900)
    order, repeats = sort_suffixes(data, start, group, 12)
    keys = [(group[i], data[start[i] : start[i] + 12].tobytes()) for i in order]
    assert keys == sorted(keys)
    assert repeats.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:])]
