"""Link near-duplicate embedding vectors through navigable graphs, one per shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import hnsw
from fleetlake.llm.components import connected_components
from fleetlake.session import checkpoint_root

LEAST_COSINE = 0.9
# Vectors are spread over this many shards, or more where a shard would hold more numbers than this.
SHARDS = 12
SHARD_NUMBERS = 8_000_000
# Queries that one task takes through a shard; it holds one Arrow batch of them at a time.
BLOCK_ROWS = 250_000
# Numbers compared at a time in double precision.
CONFIRM_NUMBERS = 1 << 20
FIRST_BEAM = 16
LEAST_RECALL = 0.98
# Room for 32-bit rounding in the search; each pair found is confirmed in double precision.
SLACK = 1e-5


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and not all zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; scaling by the largest part first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join linked ids: each id and the smallest one that it reaches, without those that are smallest."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    lowest = np.arange(len(ids))
    while True:
        both = np.minimum(lowest[a], lowest[b])
        after = lowest.copy()
        np.minimum.at(after, a, both)
        np.minimum.at(after, b, both)
        after = after[after]
        if (after == lowest).all():
            break
        lowest = after
    moved = lowest != np.arange(len(ids))
    return ids[moved], ids[lowest[moved]]


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's vectors as a stored graph, with a beam wide enough for the recall wanted."""
    rows = rows.sort_values("id")
    exact = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    graph = hnsw.build(exact.astype(np.float32))
    beam = FIRST_BEAM
    while beam < len(graph.vectors) and hnsw.recall(graph, beam, LEAST_COSINE) < LEAST_RECALL:
        beam *= 2
    layers = [layer.astype(np.int32) for layer in graph.layers]
    stored = pickle.dumps((layers, exact, rows["id"].to_numpy(), rows["copies"].to_numpy(), beam))
    return pd.DataFrame({"width": [rows["width"].iloc[0]], "shard": [rows["shard"].iloc[0]], "graph": [stored]})


def _confirmed(wanted: np.ndarray, exact: np.ndarray, q: np.ndarray, v: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """Whether each pair is near enough; those close to the limit are compared in double precision."""
    good = sims >= LEAST_COSINE + SLACK
    unsure = np.flatnonzero(~good)
    size = max(1, CONFIRM_NUMBERS // exact.shape[1])
    for k in range(0, len(unsure), size):
        some = unsure[k : k + size]
        good[some] = np.einsum("nd,nd->n", wanted[q[some]], exact[v[some]]) >= LEAST_COSINE
    return good


def _links(graph: hnsw.Graph, exact: np.ndarray, ids: np.ndarray, copies: np.ndarray, beam: int, queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Per query the vectors linked in this shard, and links that join the same groups as all pairs would."""
    wanted = _unit(np.stack(queries["vector"].to_numpy()).astype(np.float64))
    own = queries["id"].to_numpy()
    links = np.zeros(len(own), np.int64)
    for q, v, sims in hnsw.within(graph, wanted.astype(np.float32), beam, LEAST_COSINE - SLACK):
        good = _confirmed(wanted, exact, q, v, sims) & (own[q] != ids[v])
        q, v = q[good], v[good]
        links += np.bincount(q, copies[v], len(own)).astype(np.int64)
        node, lowest = local_components(own[q], ids[v])
        yield pd.DataFrame({"id": node, "links": np.zeros(len(node), np.int64), "other": lowest})
    some = links > 0
    yield pd.DataFrame({"id": own[some], "links": links[some], "other": own[some]})


def _query(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the stored graph of each width for the queries of that width, which follow it."""
    held, shard = None, ()
    for rows in batches:
        for width, part in rows.groupby("width"):
            stored = part["graph"].dropna()
            if len(stored):
                layers, exact, *rest = pickle.loads(stored.iloc[0])
                held, shard = width, (hnsw.Graph(exact.astype(np.float32), layers), exact, *rest)
            queries = part[part["graph"].isna()]
            if held == width and len(queries):
                yield from _links(*shard, queries)


def link_embeddings(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked at a cosine of 0.9 or more; the smallest id that links reach
    names the component, and the vector with that id is kept.  Null, zero and
    non-finite vectors are linked with nothing, nor are vectors of different widths.
    Equal vectors are searched for once.  ``key`` must be a whole number.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).withColumn("usable", usable(F.col("vector")))
    distinct = rows.filter("usable").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("width", F.size("vector")).checkpoint()
    n, numbers = distinct.agg(F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first()
    shards, blocks = max(SHARDS, -(-numbers // SHARD_NUMBERS)), max(1, -(-n // BLOCK_ROWS))

    sharded = distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    graphs = sharded.groupBy("width", "shard").applyInPandas(_build, "width int, shard int, graph binary").checkpoint()
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = distinct.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("shard", each(shards))
    # Every task gets one shard's graphs and then streams a block of queries past them.
    both = graphs.withColumn("block", each(blocks)).unionByName(asked.drop("copies"), allowMissingColumns=True)
    cells = both.repartitionById(shards * blocks, F.col("shard") * blocks + F.col("block"))
    cells = cells.sortWithinPartitions("width", F.col("graph").isNull()).select("width", "graph", "id", "vector")
    found = cells.mapInPandas(_query, "id long, links long, other long").checkpoint()

    groups = connected_components(found.filter("id != other").select("id", "other"))
    linked = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    linked = linked.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    named = rows.filter("usable").join(linked, "vector").select("id", "links", "component")
    named = named.union(rows.filter("not usable").select("id", F.lit(0).cast("long"), "id"))
    return named.select(
        F.col("id").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
