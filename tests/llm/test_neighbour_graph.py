"""Search in the navigable graph among very many near copies."""

from __future__ import annotations

import tracemalloc

import numpy as np

from fleetlake.llm import hnsw


def test_a_large_family_is_searched_in_bounded_memory():
    draw = np.random.default_rng(3)
    rows = draw.standard_normal(16) + 0.02 * draw.standard_normal((2000, 16))
    vectors = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    graph = hnsw.build(vectors)
    tracemalloc.start()
    pairs = 0
    for found in hnsw.within(graph, np.concatenate([vectors] * 3), 16, 0.9):
        pairs += len(found[0])
        assert len(found[0]) <= 5_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 3 * 2000 * 2000
    assert peak < 400e6
