"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Vectors are inserted and searched in batches: every step of a search moves all
queries of the batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

NEIGHBOURS = 12
BUILD_BEAM = 48
BATCH = 512
# Bytes that the tables of one batch of queries may take: visited nodes, beam and neighbours.
BATCH_BYTES = 1 << 25
# What a place in the beam takes while it moves, in bytes.
PLACE_BYTES = 64
# A query with more near nodes than this is compared with all of them.
MOST_BEAM = 64


@dataclass
class Graph:
    """Vectors and, per layer from the lowest, each node's neighbours (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    entry: int = 0


def _choose(vectors: np.ndarray, near: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
    """The neighbours to link: the nearest first, without those nearer to a chosen one.

    That leaves links to spare for other directions when a node has many copies.
    ``near`` and ``sims`` have candidates in falling order of similarity; -1 is none.
    """
    among = np.einsum("bid,bjd->bij", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        nearer = (among[:, i] * chosen).max(axis=1, initial=-1.0)
        chosen[:, i] = (near[:, i] >= 0) & ((nearer < sims[:, i]) | ~chosen.any(axis=1)) & (chosen.sum(axis=1) < keep)
    # Places left over go to the nearest of the others.
    rank = np.where(near < 0, 2, ~chosen) * near.shape[1] + np.arange(near.shape[1])
    best = np.argsort(rank, axis=1)[:, :keep]
    return np.take_along_axis(near, best, axis=1)


def _walk(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar nodes found from ``starts`` (-1 fills up), most similar first."""
    n = len(queries)
    seen = np.zeros((n, len(vectors)), bool)
    ids = np.full((n, beam), -1)
    sims = np.full((n, beam), -np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    width = min(beam, starts.shape[1])
    ids[:, :width] = starts[:, :width]
    sims[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("bwd,bd->bw", vectors[ids[:, :width]], queries), -np.inf)
    open_[:, :width] = ids[:, :width] >= 0
    rows, places = np.nonzero(open_)
    seen[rows, ids[rows, places]] = True
    active = np.arange(n)
    while len(active):
        best = np.where(open_[active], sims[active], -np.inf).argmax(axis=1)
        going = open_[active, best]
        active, best = active[going], best[going]
        if not len(active):
            break
        open_[active, best] = False
        found = links[ids[active, best]]
        fresh = (found >= 0) & ~seen[active[:, None], found]
        rows, _ = np.nonzero(fresh)
        seen[active[rows], found[fresh]] = True
        near = np.where(fresh, np.einsum("bmd,bd->bm", vectors[found], queries[active]), -np.inf)
        all_sims = np.concatenate([sims[active], near], axis=1)
        order = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        pick = lambda old, new: np.take_along_axis(np.concatenate([old, new], axis=1), order, axis=1)
        ids[active], open_[active] = pick(ids[active], np.where(fresh, found, -1)), pick(open_[active], fresh)
        sims[active] = np.take_along_axis(all_sims, order, axis=1)
    order = np.argsort(-sims, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)


def search(graph: Graph, queries: np.ndarray, beam: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Walk down the layers to ``down_to`` and return the best nodes found there and their similarity."""
    nodes, width = graph.vectors.shape
    size = max(1, BATCH_BYTES // max(nodes, PLACE_BYTES * beam, 8 * NEIGHBOURS * width))
    ids, sims = [], []
    for first in range(0, len(queries), size):
        part = queries[first : first + size]
        starts = np.full((len(part), 1), graph.entry)
        for layer in range(len(graph.layers) - 1, down_to, -1):
            starts, _ = _walk(graph.vectors, graph.layers[layer], part, starts, 1)
        found = _walk(graph.vectors, graph.layers[down_to], part, starts, beam)
        ids.append(found[0])
        sims.append(found[1])
    return np.concatenate(ids), np.concatenate(sims)


def build(vectors: np.ndarray, seed: int = 1) -> Graph:
    """A graph over unit vectors (32-bit floats), inserted in batches that at most double it."""
    n = len(vectors)
    draw = np.random.default_rng(seed).random(n)
    heights = (-np.log(np.maximum(draw, 1e-12)) / np.log(NEIGHBOURS)).astype(int)
    heights[0] = max(heights.max(initial=0), 0)
    graph = Graph(vectors, [np.full((n, NEIGHBOURS * (2 if k == 0 else 1)), -1) for k in range(heights[0] + 1)])
    done = 1
    while done < n:
        new = np.arange(done, min(n, done + min(done, BATCH)))
        for layer in range(len(graph.layers)):
            adding = new[heights[new] >= layer]
            if not len(adding):
                break
            near, sims = search(graph, vectors[adding], BUILD_BEAM, layer)
            # Members of the batch can be neighbours of each other too.
            own = vectors[adding] @ vectors[adding].T
            own[np.arange(len(adding))[:, None] <= np.arange(len(adding))] = -np.inf
            top = np.argsort(-own, axis=1)[:, :BUILD_BEAM]
            own = np.take_along_axis(own, top, axis=1)
            near = np.concatenate([near, np.where(np.isfinite(own), adding[top], -1)], axis=1)
            sims = np.concatenate([sims, own], axis=1)
            _link(graph.vectors, graph.layers[layer], adding, near, sims)
        done = new[-1] + 1
    return graph


def _link(vectors: np.ndarray, links: np.ndarray, adding: np.ndarray, near: np.ndarray, sims: np.ndarray) -> None:
    """Give new nodes their neighbours, and those the new nodes, dropping the least useful links."""
    keep = links.shape[1]
    order = np.argsort(-sims, axis=1, kind="stable")[:, :BUILD_BEAM]
    links[adding] = _pad(_choose(vectors, np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1), keep // 2), keep)
    rows, places = np.nonzero(links[adding] >= 0)
    back, source = links[adding][rows, places], adding[rows]
    order = np.argsort(back, kind="stable")
    back, source = back[order], source[order]
    nodes, first, counts = np.unique(back, return_index=True, return_counts=True)
    while len(nodes):  # up to ``keep`` new links of each node at a time
        take = np.minimum(counts, keep)
        new = np.full((len(nodes), keep), -1)
        row = np.repeat(np.arange(len(nodes)), take)
        place = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
        new[row, place] = source[first[row] + place]
        either = np.concatenate([links[nodes], new], axis=1)
        alike = np.where(either >= 0, np.einsum("bmd,bd->bm", vectors[either], vectors[nodes]), -np.inf)
        order = np.argsort(-alike, axis=1, kind="stable")
        links[nodes] = _choose(vectors, np.take_along_axis(either, order, 1), np.take_along_axis(alike, order, 1), keep)
        first, counts = first + take, counts - take
        more = counts > 0
        nodes, first, counts = nodes[more], first[more], counts[more]


def _pad(links: np.ndarray, width: int) -> np.ndarray:
    return np.pad(links, ((0, 0), (0, width - links.shape[1])), constant_values=-1)


def recall(graph: Graph, beam: int, least: float, sample: int = 256, seed: int = 2) -> float:
    """The share of sampled vectors found from a query that is just ``least`` similar to them."""
    draw = np.random.default_rng(seed)
    chosen = draw.choice(len(graph.vectors), min(sample, len(graph.vectors)), replace=False)
    wanted = graph.vectors[chosen]
    aside = draw.standard_normal(wanted.shape).astype(np.float32)
    aside -= (aside * wanted).sum(axis=1, keepdims=True) * wanted
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    queries = np.float32(least) * wanted + np.float32((1 - least**2) ** 0.5) * aside
    found, sims = search(graph, queries, beam)
    truth = np.einsum("bd,bd->b", wanted, queries)
    # An equally near copy of the vector counts as well: the search may stop at either.
    return float(((found == chosen[:, None]).any(axis=1) | (sims[:, -1] >= truth - 1e-4)).mean())


def within(graph: Graph, queries: np.ndarray, beam: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs found of at least this similarity: query, node and similarity, in portions of bounded size.

    A query whose beam is full of such nodes is searched again with twice the beam,
    and from ``MOST_BEAM`` on compared with every node, a few queries at a time.
    """
    for first in range(0, len(queries), BATCH_BYTES // (PLACE_BYTES * MOST_BEAM)):
        waiting = np.arange(first, min(len(queries), first + BATCH_BYTES // (PLACE_BYTES * MOST_BEAM)))
        width = beam
        while len(waiting) and width < len(graph.vectors) and width <= max(beam, MOST_BEAM):
            ids, sims = search(graph, queries[waiting], width)
            full = sims[:, -1] >= least
            rows, places = np.nonzero((sims >= least) & (ids >= 0) & ~full[:, None])
            yield waiting[rows], ids[rows, places], sims[rows, places]
            waiting, width = waiting[full], 2 * width
        size = max(1, BATCH_BYTES // (8 * len(graph.vectors)))
        for k in range(0, len(waiting), size):
            some = waiting[k : k + size]
            sims = queries[some] @ graph.vectors.T
            rows, nodes = np.nonzero(sims >= least)
            yield some[rows], nodes, sims[rows, nodes]
