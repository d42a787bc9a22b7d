"""Group near-duplicate documents by the words they share.

Documents with equal sets of word shingles form one class.  A similarity sketch of
each class, cut into bands, proposes pairs: classes that agree on a whole band share a
bucket.  In each bucket everyone is compared with one leader, on the full sets.
That joins most copies.  Where a bucket still holds several groups, their members are
joined on their rarest shingles, which finds every similar pair between the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.text import Slice, fingerprints, mix, slices, windows, words
from fleetlake.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Sets that are 85 % alike miss all bands with a chance of 3 in a million, at 80 % of 6 in 10,000.
BANDS, BAND_ROWS = 40, 8
# A number to add to all hashes in each round of a sketch.
TURNS = np.random.default_rng(23).integers(0, 2**63, 2 * BANDS * BAND_ROWS, dtype=np.uint64)


def shingle_sets(part: Slice, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted fingerprints.

    ASCII letters count without case.  A text with fewer words is one run; one
    without words has an empty set.
    """
    found = words(part)
    marks = fingerprints(part, found, fold_case=True)
    runs, first = windows(marks, size), found.first
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out.append(np.unique(runs[a : b - size + 1]) if b - a >= size else windows(marks[a:b], b - a) if b > a else marks[:0])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A similarity sketch of each set: two sets agree on a place with the chance of their similarity.

    In each round every element falls into a random place, and the smallest hash
    there fills it if it is still empty.  After ``places`` such rounds, round ``k``
    throws all elements into place ``k``, so every place of a set that isn't empty fills.
    """
    places = BANDS * BAND_ROWS
    sizes = np.array([len(s) for s in sets], np.int64)
    empty = np.iinfo(np.uint64).max
    out = np.full((len(sets), places), empty)
    live = np.flatnonzero(sizes)  # sets with places still to fill; an empty set has nothing to fill them
    rows = np.repeat(np.arange(len(live)), sizes[live])
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    grid = out[live]
    for turn in range(2 * places):
        if not len(live):
            break
        hashes = mix(values + TURNS[turn])
        hashes -= hashes == empty
        place = (hashes >> np.uint64(40)).astype(np.int64) % places if turn < places else turn - places
        at = rows * places + place
        flat = grid.reshape(-1)
        fills = np.flatnonzero(flat[at] == empty)
        np.minimum.at(flat, at[fills], hashes[fills])
        done = (grid != empty).all(axis=1)
        if done.any():
            out[live[done]] = grid[done]
            keep = ~done[rows]
            values, rows = values[keep], (np.cumsum(~done) - 1)[rows[keep]]
            live, grid = live[~done], grid[~done]
    return out


def _bands(sketch: np.ndarray) -> np.ndarray:
    """One number per band, which also tells the bands apart."""
    parts = sketch.reshape(len(sketch), BANDS, BAND_ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_ROWS):
        total = mix(total * np.uint64(31) + parts[:, :, k])
    return total


def _sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: ``id``, set size ``n``, two fingerprints of the whole set, and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part)
                total = lambda salt: np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64)
                bands = pa.array(_bands(sketches(sets)).view(np.int64).reshape(-1))
                yield pa.record_batch([
                    batch.column(0).slice(part.first, len(part)).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(total(1).view(np.int64)), pa.array(total(2).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands),
                ], ["id", "n", "set_a", "set_b", "bands"])

    return docs.select(key, text).mapInArrow(run, "id long, n long, set_a long, set_b long, bands array<long>")


def _full_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's whole set of shingles: ``id``, ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part)
                edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                ids = batch.column(0).slice(part.first, len(part)).cast(pa.int64())
                yield pa.record_batch([ids, pa.ListArray.from_arrays(edges, values)], ["id", "shingles"])

    return docs.select(key, text).mapInArrow(run, "id long, shingles array<long>")


def _could_link(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _pairs_between(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of classes in different groups that can be similar enough.

    With every set ordered from its rarest shingle to its most common one, two similar sets
    must meet early in both: after their first common shingle, at most the rest of
    the shorter remainder can be common too.
    """
    rows = sets.withColumnRenamed("id", "class").join(rest, "class")
    rows = rows.select("class", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("count")).filter("count > 1")
    # Shingles of one set alone come first and meet nothing; only their number matters.
    ordered = rows.join(common, "shingle").groupBy("class", "group", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("found")
    )
    early = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("found"))
    ordered = ordered.filter(early > 0).select(
        "class", "group", "n", F.size("found").alias("kept"), F.posexplode(F.slice("found", F.lit(1), early.cast("int"))).alias("place", "found")
    )
    ordered = ordered.select("class", "group", "n", F.col("found.shingle").alias("shingle"), (F.col("kept") - F.col("place")).alias("left"))
    x, y = ordered.alias("x"), ordered.alias("y")
    needed = percent * (F.col("x.n") + F.col("y.n"))
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group"))
    meet &= (100 + percent) * F.least("x.left", "y.left") >= needed
    return x.join(y, meet).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()


def group_near_duplicates(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the smallest id that links
    reach, and the document with that id is kept.  Texts that are null or have no
    words are linked with nothing.  ``key`` must be a whole number; rows that repeat one
    count as equal documents.
    """
    checkpoint_root(docs.sparkSession)
    sketched = _sketched(docs, key, text).checkpoint()
    same = ["n", "set_a", "set_b"]
    classes = sketched.filter("n > 0").groupBy(*same).agg(F.min("id").alias("class"), F.first("bands").alias("bands"))
    classes = classes.checkpoint()

    seats = classes.select("class", "n", F.explode("bands").alias("bucket"))
    shared = seats.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    crowd = seats.join(shared, "bucket").checkpoint()
    involved = crowd.select(F.col("class").alias(key)).distinct()
    # A repeated key would repeat its set; one row of it is enough.
    sets = _full_sets(docs.select(key, text).join(involved, key, "left_semi"), key, text).dropDuplicates(["id"]).checkpoint()

    # The leader is who meets the most others in all its buckets: the least edited of a family of copies.
    fame = crowd.groupBy("class").agg(F.sum("members").alias("fame"))
    first = F.max_by(F.struct("class", "n"), F.struct("fame", "class")).alias("leader")
    leaders = crowd.join(fame, "class").groupBy("bucket").agg(first)
    led = crowd.join(leaders, "bucket").filter("class != leader.class")
    led = led.filter(_could_link(F.col("n"), F.col("leader.n"), percent))
    links = _confirm(led.select(F.col("leader.class").alias("a"), F.col("class").alias("b")).distinct(), sets, percent).checkpoint()
    groups = connected_components(links)

    grouped = crowd.join(groups.withColumnRenamed("node", "class"), "class", "left")
    grouped = grouped.select("bucket", "class", F.coalesce("component", "class").alias("group"))
    split = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    rest = grouped.join(split.select("bucket"), "bucket").select("class", "group").distinct().checkpoint()
    groups = connected_components(links.union(_confirm(_pairs_between(rest, sets, percent), sets, percent)))

    named = classes.select(*same, "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.select(*same, F.coalesce("component", "class").alias("component"))
    placed = sketched.select("id", *same).join(named, same, "left")
    placed = placed.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    return placed.withColumn("kept", F.col("component_id") == F.col(key))
