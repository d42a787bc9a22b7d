"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it, and a
document's score is the sum of the log-probabilities.  The network predicts classes of
words: the most frequent words have one each, and the others share classes by
frequency, length and outer characters.  Within its class a word is as likely as its
share of the class's occurrences.  The number of classes grows with the vocabulary, and
the count of every word is looked up in partitions, so no task holds the vocabulary.
The network is trained where the documents lie: every task trains a copy on its share,
and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import Slice, Words, fingerprints, slices, words
from fleetlake.session import work_dir
from fleetlake.sources.files import delete_folder

# Words with a class of their own, as a multiple of the root of the number of different words.
OWN_CLASSES = 1
SHAPES = 64
REACH = (-2, -1, 1, 2)
HIDDEN = 8
# Training predicts every word, so many in a step.
STEP_WORDS = 4096
RATE = 0.2
SCORED_WORDS = 4096
# Levels of the tree of classes that are handled as one matrix.
NEAR_ROOT = 5
# Bytes of text whose words are looked up together: a word that recurs there is looked up once.
LOOKED_UP_BYTES = 1 << 22


def _byte_kinds() -> np.ndarray:
    """Four kinds of bytes: lower-case and non-ASCII letters, upper case, digits, and the rest."""
    kinds = np.full(256, 3, np.int64)
    kinds[97:123] = 0
    kinds[0x80:] = 0
    kinds[65:91] = 1
    kinds[48:58] = 2
    return kinds


BYTE_KINDS = _byte_kinds()


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers below 2**24, mostly small ones, compressed byte by byte of their value."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 3 * count, "zstd"), np.uint8).reshape(3, count).astype(np.int32)
    return planes[0] | planes[1] << 8 | planes[2] << 16


def shapes(part: Slice, found: Words) -> np.ndarray:
    """The shape of each word, from 0: length in four steps, and kinds of its first and last byte."""
    steps = np.searchsorted([3, 6, 10], found.end - found.start, "left")
    return steps * 16 + BYTE_KINDS[part.data[found.start]] * 4 + BYTE_KINDS[part.data[found.end - 1]]


def pack(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts in slices: each slice's different words, and per text where its words stand among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), LOOKED_UP_BYTES):
                found = words(part)
                place, marks = pd.factorize(fingerprints(part, found).view(np.int64))
                n = np.bincount(place, minlength=len(marks))
                shape = np.empty(len(marks), np.int32)
                shape[place] = shapes(part, found)
                # Frequent words come first, so that most places are small numbers.
                order = np.argsort(-n, kind="stable")
                new_place = np.empty(len(order), np.int32)
                new_place[order] = np.arange(len(order))
                row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.record_batch([
                    row(batch.column(0).slice(part.first, len(part))), row(pa.array(found.counts)),
                    pa.array([squeeze(new_place[place])], pa.binary()), row(pa.array(marks[order])),
                    row(pa.array(shape[order])), row(pa.array(n[order])),
                ], ["keys", "n_words", "places", "words", "shapes", "n"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{kind}>, n_words array<long>, places binary, words array<long>, shapes array<int>, n array<long>"
    return docs.select(key, text).mapInArrow(run, schema).withColumn("slice", F.monotonically_increasing_id())


def slice_words(packed: DataFrame) -> DataFrame:
    """One row for each different word of a slice: ``slice``, its ``place`` there, ``word``, ``shape`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found, shape, n = (batch.column(c)[k].values for c in (1, 2, 3))
                same = np.full(len(found), batch.column(0)[k].as_py())
                yield pa.record_batch([same, np.arange(len(found), dtype=np.int32), found, shape, n], ["slice", "place", "word", "shape", "n"])

    return packed.select("slice", "words", "shapes", "n").mapInArrow(run, "slice long, place int, word long, shape int, n long")


def count_words(found: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (a fingerprint), ``shape`` and ``n``."""
    return found.groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The classes: of frequent words (sorted fingerprints), and of the others by shape and frequency.

    ``totals`` has the occurrences of each class, and ``shared`` the class of each
    shape and power of two in a word's count.
    """

    marks: np.ndarray
    classes: np.ndarray
    shared: np.ndarray
    totals: np.ndarray

    def classify(self, marks: np.ndarray, shape: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The class of each word, given how often it occurs in all texts."""
        out = self.shared[shape, np.log2(n).astype(int)]
        if len(self.marks):
            at = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
            known = self.marks[at] == marks
            out[known] = self.classes[at[known]]
        return out


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Classes for the words of a corpus."""
    top = counts.orderBy(F.desc("n"), "word").limit(int(OWN_CLASSES * counts.count() ** 0.5)).toPandas()
    power = F.floor(F.log2("n")).cast("int").alias("power")
    rest = counts.groupBy("shape", power).agg(F.sum("n").alias("n")).orderBy("power", "shape").toPandas()
    shared = np.zeros((SHAPES, 64), np.int64)
    shared[rest["shape"], rest["power"]] = len(top) + np.arange(len(rest))
    totals = np.concatenate([top["n"], rest["n"]]).astype(float)
    np.subtract.at(totals, shared[top["shape"], np.log2(top["n"].to_numpy(float)).astype(int)], top["n"])
    order = np.argsort(top["word"].to_numpy(np.int64))
    return Vocabulary(top["word"].to_numpy(np.int64)[order], order, shared, totals)


def classify_texts(packed: DataFrame, found: DataFrame, counts: DataFrame, known: Vocabulary, kind: str) -> DataFrame:
    """Per slice the ``classes`` of all words, and per text the summed log ``share`` of its words in their classes."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, shape, n = (column.to_numpy() for column in batch.columns)
            classes = known.classify(marks, shape, n)
            yield pa.record_batch([batch.column(0), classes.astype(np.int32), np.log(n / known.totals[classes]).astype(np.float32)], ["word", "class", "share"])

    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        place = table["place"].to_numpy()
        classes, share = np.empty(len(place), np.int32), np.empty(len(place))
        classes[place], share[place] = table["class"].to_numpy(), table["share"].to_numpy()
        n_words = texts["n_words"][0].values.to_numpy()
        places = unsqueeze(texts["places"][0].as_py(), n_words.sum())
        sums = np.concatenate([[0], np.cumsum(share[places])])[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.table({
            "keys": texts["keys"], "n_words": texts["n_words"], "share": pa.array([np.diff(sums)], pa.list_(pa.float64())),
            "classes": pa.array([classes[places].tobytes()], pa.binary()),
        })

    of_word = counts.select("word", "shape", "n").mapInArrow(classify, "word long, class int, share float")
    looked_up = found.select("slice", "place", "word").join(of_word, "word").select("slice", "place", "class", "share")
    texts = packed.select("slice", "keys", "n_words", "places").groupBy("slice")
    return texts.cogroup(looked_up.groupBy("slice")).applyInArrow(run, f"keys array<{kind}>, n_words array<long>, share array<double>, classes binary")


class Network:
    """Predicts a word's class from the classes around it, through one hidden layer.

    The classes are the leaves of a binary tree, and the network decides at each node on the
    way down, so the work for a word grows with the logarithm of their number.  Without
    training it gives each class its share of all words.
    """

    def __init__(self, totals: np.ndarray, seed: int = 5):
        self.outside = len(totals)
        self.depth = max(1, int(len(totals) - 1).bit_length())
        self.leaves = 1 << self.depth
        self.deep = max(0, self.depth - NEAR_ROOT)  # levels whose nodes are looked up
        below = np.zeros(2 * self.leaves)
        below[self.leaves : self.leaves + len(totals)] = totals
        for node in range(self.leaves - 1, 0, -1):
            below[node] = below[2 * node] + below[2 * node + 1]
        sides = np.log(np.maximum(below, 1e-9)).reshape(-1, 2)
        self.usual = (sides[:, 1] - sides[:, 0]).astype(np.float32)
        # A row for each class at each place in REACH, then one for each node.
        self.nodes_from = len(REACH) * (self.outside + 1)
        self.weights = np.zeros((self.nodes_from + self.leaves, HIDDEN), np.float32)
        self.weights[: self.nodes_from] = np.random.default_rng(seed).standard_normal((self.nodes_from, HIDDEN)) * 0.3

    def _forward(self, around: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, ...]:
        """The rows used, the hidden layer, the nodes, the turns taken there and how they were foreseen.

        Everyone passes the nodes near the root, so their scores are a matrix product; those of the
        deeper ones are looked up for each word.
        """
        rows = around + (np.arange(len(REACH)) * (self.outside + 1))[:, None]
        hidden = np.tanh(self.weights[rows].sum(axis=0))
        path = (middle + self.leaves)[:, None] >> np.arange(self.depth + 1)
        nodes, right = path[:, 1:], path[:, :-1] & 1
        scores = self.usual[nodes]
        scores[:, self.deep :] += np.take_along_axis(hidden @ self.near_root.T, nodes[:, self.deep :], axis=1)
        towards = self.weights[self.nodes_from + nodes[:, : self.deep]]
        scores[:, : self.deep] += np.einsum("ndh,nh->nd", towards, hidden)
        return rows, hidden, nodes, towards, right, scores

    @property
    def near_root(self) -> np.ndarray:
        return self.weights[self.nodes_from :][: 1 << (self.depth - self.deep)]

    def log_probability(self, around: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """Of each middle class given those around it (one row per place in REACH)."""
        *_, right, scores = self._forward(around, middle)
        # No turn is held to be less likely than e ** -20, so the product can't vanish.
        turns = 1 / (1 + np.exp(np.minimum(np.where(right, -scores, scores), 20)))
        return np.log(np.prod(turns, axis=1, dtype=float))

    def slopes(self, around: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the summed loss changes with each weight, and how often each row of them was used."""
        rows, hidden, nodes, towards, right, scores = self._forward(around, middle)
        slope = 1 / (1 + np.exp(-scores)) - right.astype(np.float32)
        near = np.zeros((len(middle), len(self.near_root)), np.float32)
        np.put_along_axis(near, nodes[:, self.deep :], slope[:, self.deep :], axis=1)
        back = near @ self.near_root + np.einsum("nd,ndh->nh", slope[:, : self.deep], towards)
        back *= 1 - hidden**2
        used = np.concatenate([rows.ravel(), self.nodes_from + nodes[:, : self.deep].ravel()])
        grads = np.empty((len(used), HIDDEN))
        grads[: rows.size].reshape(*rows.shape, HIDDEN)[:] = back
        below = grads[rows.size :].reshape(len(middle), self.deep, HIDDEN)
        np.multiply(slope[:, : self.deep, None], hidden[:, None, :], out=below)
        place = (used * HIDDEN)[:, None] + np.arange(HIDDEN)
        total = np.bincount(place.ravel(), grads.ravel(), self.weights.size).reshape(self.weights.shape).astype(np.float32)
        total[self.nodes_from :][: len(near.T)] += near.T @ hidden
        uses = np.bincount(used, minlength=len(self.weights))
        uses[self.nodes_from :] += np.bincount(nodes[:, self.deep :].ravel(), minlength=self.leaves)
        return total, uses

    def learn(self, around: np.ndarray, middle: np.ndarray, seen: np.ndarray, uses: np.ndarray) -> None:
        """One step of Adagrad; ``seen`` holds the squares of earlier slopes."""
        total, used = self.slopes(around, middle)
        seen += total**2
        uses += used
        self.weights -= RATE * total / np.sqrt(seen)


def surroundings(classes: np.ndarray, text: np.ndarray, outside: int) -> np.ndarray:
    """The classes at each place in REACH around every word; ``outside`` beyond its text."""
    out = np.full((len(REACH), len(classes)), outside)
    for k, step in enumerate(REACH):
        to, source = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        out[k, to] = np.where(text[to] == text[source], classes[source], outside)
    return out


def _texts(classes: pa.Scalar, n_words: pa.Scalar, outside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's classes, those around them, and the number of words of each text."""
    own, n = np.frombuffer(classes.as_py(), np.int32), n_words.values.to_numpy()
    return own, surroundings(own, np.repeat(np.arange(len(n)), n), outside), n


def train(coded: DataFrame, totals: np.ndarray) -> Network:
    """The average of the networks that the tasks train; each row of weights counts by its uses."""
    columns = [f"w{k}" for k in range(HIDDEN)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(totals)
        seen, uses = np.ones_like(network.weights), np.zeros(len(network.weights), np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                classes, around, _ = _texts(batch.column(0)[k], batch.column(1)[k], network.outside)
                around = np.ascontiguousarray(around.T)  # what a step picks out lies together
                chosen = np.random.default_rng(len(classes)).permutation(len(classes))
                for first in range(0, len(chosen), STEP_WORDS):
                    step = chosen[first : first + STEP_WORDS]
                    network.learn(around[step].T, classes[step], seen, uses)
        used = np.flatnonzero(uses)
        weighted = network.weights[used].astype(float) * uses[used, None]
        yield pa.record_batch([used.astype(np.int32), uses[used], *weighted.T.copy()], ["row", "uses", *columns])

    parts = coded.select("classes", "n_words").mapInArrow(learn, "row int, uses long, " + ", ".join(f"{c} double" for c in columns))
    mean = parts.groupBy("row").agg(*[(F.sum(c) / F.sum("uses")).cast("float").alias(c) for c in columns]).toPandas()
    network = Network(totals)
    network.weights[mean["row"]] = mean[columns]
    return network


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``n_words``, ``log_likelihood`` (the sum over its words) and ``mean_log_likelihood``.

    A null text and one without words have a sum of 0 and no mean.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()

    paths = {name: work_dir(spark, f"likelihood-{name}") for name in ("packed", "counts", "coded")}

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(paths[name], compression="zstd")
        return spark.read.schema(rows.schema).parquet(paths[name])

    packed = stored(pack(docs, key, text), "packed")
    found = slice_words(packed)
    counts = stored(count_words(found), "counts")
    known = vocabulary(counts)
    coded = stored(classify_texts(packed, found, counts, known, kind), "coded")
    for name in ("packed", "counts"):
        delete_folder(spark, paths[name])
    network = train(coded, known.totals)
    names = [key, "n_words", "log_likelihood", "mean_log_likelihood"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                classes, around, n = _texts(batch.column(3)[k], batch.column(1)[k], network.outside)
                chance = np.zeros(len(classes) + 1)
                for first in range(0, len(classes), SCORED_WORDS):
                    step = slice(first, first + SCORED_WORDS)
                    chance[1:][step] = network.log_probability(around[:, step], classes[step])
                total = np.diff(np.cumsum(chance)[np.concatenate([[0], np.cumsum(n)])]) + batch.column(2)[k].values.to_numpy()
                yield pa.record_batch([
                    batch.column(0)[k].values, pa.array(n), pa.array(np.where(n > 0, total, 0.0)),
                    pa.array(total / np.maximum(n, 1), mask=n == 0),
                ], names)

    return coded.select("keys", "n_words", "share", "classes").mapInArrow(
        score, f"`{key}` {kind}, n_words long, log_likelihood double, mean_log_likelihood double"
    )
