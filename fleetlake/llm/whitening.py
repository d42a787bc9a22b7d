"""Whiten embedding vectors: rotate and scale them so that their components are uncorrelated.

Entries are taken as whole numbers, so every sum over the table is exact and the order of
rows never shows.  Covariances come from squares alone: the variance of the sum of two
dimensions, less the variance of each, is twice their covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import checkpoint_root

# An entry c is kept as the whole number floor(STEPS * c) + ORIGIN.
STEPS, ORIGIN = 64, 1_000_000
LARGEST = 2**63 - 1


@dataclass
class Whitening:
    """A fitted transformation, with the whole-number sums it rests on."""

    n: int
    centre: np.ndarray  # whole numbers near the means
    rest: np.ndarray  # sums of what the vectors exceed the centre by
    components: np.ndarray  # one row for each component, by falling eigenvalue
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(STEPS))) + F.lit(ORIGIN))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    infinite = [float("inf"), float("-inf")]
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & ~c.cast("double").isin(infinite))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _sum_of_squares(values: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each column, as Python integers."""
    largest = int(np.abs(values).max(initial=0))
    if largest >= 1 << 30:
        return (values.astype(object) ** 2).sum(0)
    rows = max(1, (1 << 62) // max(1, largest * largest))
    total = np.zeros(values.shape[1], object)
    for first in range(0, len(values), rows):
        total += (values[first : first + rows] ** 2).sum(0).astype(object)
    return total


def _squares(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each dimension and each sum of two, the sum of centred squares over the task's vectors."""
    width = len(centre)
    totals = [np.zeros(width - i, object) for i in range(width)]
    for batch in batches:
        if len(batch):
            values = _matrix(batch["x"]) - centre
            for i in range(width):
                sums = values[:, i:] + values[:, i : i + 1]
                sums[:, 0] = values[:, i]
                totals[i] += _sum_of_squares(sums)
    pairs = [(i, i + k, str(total)) for i in range(width) for k, total in enumerate(totals[i])]
    i, j, squares = zip(*pairs)
    yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "squares": squares})


def _fit(x: DataFrame, width: int, most: int) -> Whitening | None:
    """Fit to the distinct vectors of ``x``."""
    checkpoint_root(x.sparkSession)
    vectors = x.distinct().checkpoint()
    exact = [F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(width)]
    n, *sums = vectors.agg(F.count("*"), *exact).first()
    if not n:
        return None
    sums = [int(total) for total in sums]
    centre = np.array([total // n for total in sums], np.int64)
    rest = [total - n * int(c) for total, c in zip(sums, centre)]

    squares = vectors.mapInArrow(partial(_squares, centre=centre), "i int, j int, squares string")
    squares = squares.groupBy("i", "j").agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares"))
    spread = {}  # n * n times the variance of a dimension, or of the sum of two
    for i, j, total in squares.collect():
        own = rest[i] if i == j else rest[i] + rest[j]
        spread[i, j] = n * int(total) - own * own
    covariance = np.zeros((width, width))
    for (i, j), pair in spread.items():
        twice = 2 * pair if i == j else pair - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)

    values, vectors_ = np.linalg.eigh(covariance)
    falling = np.argsort(-values)[:most]
    falling = falling[values[falling] > max(values.max(), 0) * width * np.finfo(float).eps]
    components = vectors_[:, falling].T / np.sqrt(values[falling])[:, None]
    error = np.abs(components @ covariance @ components.T - np.eye(len(falling))).max(initial=0)
    explained = values[falling] / np.trace(covariance) if len(falling) else values[falling]
    return Whitening(n, centre, np.array(rest, object), components, explained, float(error))


def _deviation(values: np.ndarray, fit: Whitening) -> list[int | None]:
    """The exact sum of (n * x - S) ** 2 over the dimensions; null beyond a long."""
    bound = (float(np.abs(values).max(initial=0)) + 1) * fit.n
    if bound * bound * values.shape[1] < 2.0**62:
        return ((values * fit.n - fit.rest.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((values.astype(object) * fit.n - fit.rest) ** 2).sum(1)
    return [total if total <= LARGEST else None for total in exact]


def _apply(batches: Iterator[pa.RecordBatch], fit: Whitening, key: str) -> Iterator[pa.RecordBatch]:
    count = len(fit.components)
    mean = fit.rest.astype(float) / fit.n
    for batch in batches:
        if not len(batch):
            continue
        values = _matrix(batch["x"]) - fit.centre
        row = np.repeat(np.arange(len(values)), count)
        yield pa.RecordBatch.from_pydict(
            {
                key: batch[key].take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                "n": pa.array(np.full(len(row), fit.n)),
                "deviation": pa.array(_deviation(values, fit), pa.int64()).take(pa.array(row)),
                "whitened": pa.array(((values - mean) @ fit.components.T).ravel()),
                "explained": pa.array(np.tile(fit.explained, len(values))),
                "identity_error": pa.array(np.full(len(row), fit.identity_error)),
            }
        )


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's values on the leading components, one row for each.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (the distinct
    vectors fitted), ``deviation`` (the exact squared distance from the mean, times n * n; null when
    it exceeds a long), ``whitened`` (of mean 0 and variance 1 over the distinct vectors),
    ``explained`` (the component's part of all variance) and ``identity_error`` (how far the
    whitened covariances are from the identity).

    Vectors that are null or empty, or hold an entry that is null or not finite, give no rows, nor do those
    of another length than most vectors have (of equally frequent ones, the longest).  Directions
    without any variance are no components.  Repeated rows are fitted once and each give their rows.
    """
    x = vectors.filter(usable(F.col(vector))).select(F.col(key), whole_numbers(F.col(vector)).alias("x"))
    lengths = x.groupBy(F.size("x").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    fit = None
    if usual:
        x = x.filter(F.size("x") == usual["width"])
        fit = _fit(x.select("x"), usual["width"], components)
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return x.mapInArrow(partial(_apply, fit=fit, key=key), schema)
