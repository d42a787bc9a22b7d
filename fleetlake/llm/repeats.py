"""Remove passages that an earlier document already holds, byte for byte.

A string of ``length`` bytes is removed from a document when it also starts in a
document of a smaller id.  Comparing all such strings would shuffle many times the
text, so the work is narrowed down without losing any of them:

1. Every string is known by an *anchor*: of all 20-byte strings in it, the one with the
   least hash.  Equal strings have equal anchors, and neighbouring strings mostly share
   theirs, so that a text falls into blocks of about 15 strings.
2. The blocks of an anchor meet in one place by their hashes.  An anchor of a single
   document is done with, as are whole blocks that an earlier document repeats.
3. What is left are the edges of repeated passages.  Their texts are brought together and
   their suffixes sorted (``suffixes``); strings that sort as equal are the same.

Blocks that occur again and again in one slice of the input leave it once, so a passage
found in a third of all documents adds one row for each slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.suffixes import PrefixHashes, sort_suffixes
from fleetlake.llm.text import Slice, mix, slices
from fleetlake.session import work_dir

SLICE_BYTES = 2 << 20
# Text whose blocks are compared in one task, and blocks whose suffixes are sorted in one.
BUCKET_BYTES = 8 << 20
BUCKET_BLOCKS = 20_000
# An anchor with more different blocks than this has them compared string by string, spread over tasks.
CROWDED = 20_000
# Frequent strings make poor anchors.  They are looked for in a sample of this size, where one in
# 10,000 blocks makes a string frequent.  The choice of anchors changes the work, never the result.
SAMPLE_BYTES = 16 << 20
FREQUENT = 10_000

COPIED, COMPARE, COMPARE_STRINGS = 0, 1, 2
BLOCK = np.dtype(
    [("anchor", "u8"), ("block", "u8"), ("doc", "i8"), ("check", "i4"), ("start", "i4"), ("count", "u1"), ("lead", "u1"), ("settled", "?")]
)
CUT = np.dtype([("anchor", "u8"), ("doc", "i8"), ("check", "i4"), ("start", "i4"), ("count", "u1"), ("lead", "u1")])
MARKS = "doc long, check int, start int, count int, lead int, anchor long, kind int"
SPANS = "doc long, check int, start int, size int"


def _packed_type(fields: np.dtype, more: str = "") -> str:
    return "bucket long" + "".join(f", `{name}` binary" for name in fields.names) + more


def _anchor_bytes(length: int) -> int:
    return max(1, length * 2 // 5)


def _is_frequent(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted list; a table of their top bits rules most of them out."""
    top = np.zeros(1 << 20, bool)
    top[frequent >> np.uint64(44)] = True
    found = top[hashes >> np.uint64(44)]
    maybe = np.flatnonzero(found)
    found[maybe] = np.isin(hashes[maybe], frequent)
    return found


def find_blocks(part: Slice, length: int, frequent: np.ndarray) -> np.ndarray:
    """The blocks of a slice: neighbouring strings of ``length`` bytes that share their anchor.

    ``start`` is where the first string begins in its text, ``count`` the number of
    strings, ``lead`` the bytes between the start and the anchor, and ``doc`` the text's
    index in the slice.
    """
    if len(part.data) < length:
        return np.empty(0, BLOCK)
    text = PrefixHashes(part.data)
    width = _anchor_bytes(length)
    least = text.every(width) >> np.uint64(1)
    if len(frequent):
        least |= _is_frequent(least, frequent).astype(np.uint64) << np.uint64(63)
    # The least hash of every window and its first place, by windows of doubling size.
    place = np.arange(len(least), dtype=np.int32)
    size, whole = 1, length - width + 1
    while size < whole:
        step = min(size, whole - size)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        size += step
    at = np.arange(len(least))
    inside = np.repeat(part.offsets[1:], np.diff(part.offsets))[: len(least)] - at >= length
    opens = inside.copy()
    opens[1:] &= ~(inside[:-1] & (place[1:] == place[:-1]))
    start = np.flatnonzero(opens)
    if not len(start):
        return np.empty(0, BLOCK)
    found = np.empty(len(start), BLOCK)
    found["count"] = np.diff(np.cumsum(inside)[start], append=inside.sum() + 1)
    found["anchor"] = least[start]
    found["block"] = text.of(start, found["count"].astype(np.int64) + length - 1)
    found["doc"] = np.searchsorted(part.offsets, start, "right") - 1
    found["start"] = start - part.offsets[found["doc"]]
    found["lead"] = place[start] - start
    return found


def _least_by(keys: tuple[np.ndarray, ...], values: np.ndarray) -> np.ndarray:
    """For each row, the least value among the rows with the same keys; all sorted by the keys."""
    changed = np.zeros(len(values), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    firsts = np.flatnonzero(changed)
    least = np.minimum.reduceat(values, firsts) if len(firsts) else values
    return np.repeat(least, np.diff(firsts, append=len(values)))


def _settle(found: np.ndarray) -> np.ndarray:
    """Mark the blocks that a smaller document of the same slice repeats."""
    found = found[np.lexsort((found["doc"], found["block"], found["anchor"]))]
    found["settled"] = found["doc"] > _least_by((found["anchor"], found["block"]), found["doc"])
    return found[np.lexsort((found["start"], found["doc"]))]


def _pack(rows: np.ndarray, bucket: np.ndarray, texts: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket, with a binary column for each field (and one of equal pieces of text)."""
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    firsts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.split(rows, firsts[1:])
    columns = {"bucket": pa.array(bucket[firsts].astype(np.int64))}
    for name in rows.dtype.names:
        columns[name] = pa.array([np.ascontiguousarray(part[name]).tobytes() for part in parts], pa.binary())
    if texts is not None:
        pieces = np.split(texts[order], firsts[1:])
        columns["text"] = pa.array([b"".join(piece) for piece in pieces], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _unpack(table: pa.Table, fields: np.dtype) -> np.ndarray:
    columns = {
        name: np.frombuffer(b"".join(table[name].to_pylist()), fields[name]) for name in fields.names
    }
    rows = np.empty(len(columns[fields.names[0]]), fields)
    for name, values in columns.items():
        rows[name] = values
    return rows


def _scan(
    batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, checks = batch["doc"].to_numpy(), batch["check"].to_numpy()
        for part in slices(batch["text"], SLICE_BYTES):
            found = find_blocks(part, length, frequent)
            if len(found):
                row = found["doc"] + part.first
                found["doc"], found["check"] = docs[row], checks[row]
                found = _settle(found)
                # Settled blocks need no meeting place, so they are spread evenly.
                key = np.where(found["settled"], found["block"] ^ found["doc"].view(np.uint64), found["anchor"])
                yield _pack(found, (key % np.uint64(buckets)).astype(np.int64))


def _meet(table: pa.Table, crowded: int) -> pa.Table:
    """Of all blocks of some anchors, those that are copies and those whose strings must be compared."""
    rows = _unpack(table, BLOCK)
    settled, rows = rows[rows["settled"]], rows[~rows["settled"]]
    rows = rows[np.lexsort((rows["doc"], rows["block"], rows["anchor"]))]
    anchor, block, doc = rows["anchor"], rows["block"], rows["doc"]
    copied = doc > _least_by((anchor, block), doc)
    new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
    firsts = np.flatnonzero(new_anchor)
    sizes = np.diff(firsts, append=len(rows))
    different = np.add.reduceat(new_anchor | (np.diff(block, prepend=block[:1]) != 0), firsts) if len(rows) else sizes
    several_docs = np.minimum.reduceat(doc, firsts) < np.maximum.reduceat(doc, firsts) if len(rows) else sizes > 0
    compare = np.repeat(several_docs & (different > 1), sizes) & ~copied
    kind = np.where(copied, COPIED, np.where(np.repeat(different, sizes) > crowded, COMPARE_STRINGS, COMPARE))
    rows, kind = rows[copied | compare], kind[copied | compare]
    rows = np.concatenate([settled, rows])
    columns = {name: rows[name].astype(np.int32) for name in ("check", "start", "count", "lead")}
    columns |= {"doc": rows["doc"], "anchor": rows["anchor"].view(np.int64)}
    columns["kind"] = np.concatenate([np.full(len(settled), COPIED), kind]).astype(np.int32)
    return pa.table({name: np.ascontiguousarray(columns[name]) for name in ("doc", "check", "start", "count", "lead", "anchor", "kind")})


def _cut(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The texts of the blocks to compare, under the anchor that brings them together."""
    for batch in batches:
        bodies, docs, checks = batch["text"].to_pylist(), batch["doc"].to_numpy(), batch["check"].to_numpy()
        rows, texts = [], []
        for body, doc, check, cuts in zip(bodies, docs, checks, batch["cuts"]):
            body = body.encode()
            cuts = cuts.values
            cut = {name: cuts.field(name).to_numpy() for name in ("start", "count", "lead", "anchor", "kind")}
            plain = cut["kind"] == COMPARE
            for start, count, lead, anchor in zip(*(cut[name][plain].tolist() for name in ("start", "count", "lead", "anchor"))):
                rows.append((anchor % 2**64, doc, check, start, count, lead))
                texts.append(body[start : start + count + length - 1])
            for start, count in zip(cut["start"][~plain].tolist(), cut["count"][~plain].tolist()):
                for first in range(start, start + count):
                    string = body[first : first + length]
                    own = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little")
                    rows.append((own, doc, check, first, 1, 0))
                    texts.append(string)
        if rows:
            cut, pieces = np.array(rows, CUT), np.array(texts, object)
            yield _pack(cut, (cut["anchor"] % np.uint64(buckets)).astype(np.int64), pieces)


def _compare(table: pa.Table, length: int) -> pa.Table:
    """Sort the strings of some anchors' blocks; those found in a smaller document are copies."""
    blocks = _unpack(table, CUT)
    data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    count = blocks["count"].astype(np.int64)
    stop = np.cumsum(count + length - 1)
    block = np.repeat(np.arange(len(blocks)), count)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    start = (stop - count - length + 1)[block] + nth
    # Equal strings have their anchor in the same place, and the same eight bytes at both ends.
    place = (blocks["lead"][block] - nth).astype(np.uint64)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    ends = [eight[start + at].view(np.uint64)[:, 0] for at in (0, length - 8)]
    key = mix(mix(mix(blocks["anchor"][block] + place) + ends[0]) + ends[1])
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(size[group] > 1)
    order, repeats = sort_suffixes(data, start[shared], np.unique(group[shared], return_inverse=True)[1], length)
    order = shared[order]
    doc = blocks["doc"][block]
    copied = np.zeros(len(block), bool)
    copied[order] = doc[order] > _least_by((np.cumsum(~repeats),), doc[order])
    opens = copied & ~np.concatenate([[False], copied[:-1] & (block[1:] == block[:-1])])
    first = np.flatnonzero(opens)
    run = np.diff(np.cumsum(copied)[first], append=copied.sum() + 1) if len(first) else first
    rows = blocks[block[first]]
    return pa.table(
        {
            "doc": np.ascontiguousarray(rows["doc"]),
            "check": np.ascontiguousarray(rows["check"]),
            "start": (rows["start"] + nth[first]).astype(np.int32),
            "size": (run + length - 1).astype(np.int32),
        }
    )


def _remove(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for body, found in zip(batch["text"].to_pylist(), batch["spans"]):
            body = np.frombuffer(body.encode(), np.uint8)
            edges = np.zeros(len(body) + 1, np.int64)
            if found.is_valid:
                start = found.values.field("start").to_numpy()
                np.add.at(edges, start, 1)
                np.add.at(edges, start + found.values.field("size").to_numpy(), -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(body[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
        out = {name: batch[name] for name in columns}
        out |= {"n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
        yield pa.RecordBatch.from_pydict(out | {"kept": pa.array(kept, pa.binary())})


def _frequent_anchors(texts: DataFrame, total: int, length: int) -> np.ndarray:
    share = min(1.0, SAMPLE_BYTES / max(total, 1))
    sample = texts.filter(F.pmod(F.xxhash64("doc", "check"), F.lit(1_000_000)) < int(share * 1_000_000))

    def anchors(batches):
        for batch in batches:
            for part in slices(batch["text"], SLICE_BYTES):
                found = find_blocks(part, length, np.empty(0, np.uint64))
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(np.ascontiguousarray(found["anchor"]).view(np.int64))})

    counts = sample.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    least = max(100, int(share * total) // 15 // FREQUENT)
    found = [row["anchor"] for row in counts.filter(F.col("count") > least).collect()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def remove_repeats(
    docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """What each document keeps once the passages of documents with smaller ids are cut out.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (the runs removed) and ``kept``
    (the remaining bytes; a cut may fall inside a character).  Texts are compared as UTF-8 bytes
    and never changed while being judged; ``length`` is 8 or more.  A null text is empty, a null id counts as the greatest, and
    rows that share an id remove nothing from each other.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.hash(body).alias("check"),  # tells apart different texts under one id
        body.alias("text"),
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = _frequent_anchors(texts, total, length)
    scan = partial(_scan, length=length, frequent=frequent, buckets=1 + total // BUCKET_BYTES)
    blocks = texts.select("doc", "check", "text").mapInArrow(scan, _packed_type(BLOCK))
    path = work_dir(spark, "repeats")
    blocks.groupBy("bucket").applyInArrow(lambda table: _meet(table, crowded), MARKS).write.parquet(path)
    marks = spark.read.parquet(path)

    compared = marks.filter(F.col("kind") != COPIED)
    cuts = compared.groupBy("doc", "check").agg(
        F.collect_list(F.struct("start", "count", "lead", "anchor", "kind")).alias("cuts")
    )
    cut = partial(_cut, length=length, buckets=1 + compared.count() // BUCKET_BLOCKS)
    pieces = texts.join(cuts, ["doc", "check"]).select("doc", "check", "text", "cuts")
    pieces = pieces.mapInArrow(cut, _packed_type(CUT, ", text binary"))
    found = pieces.groupBy("bucket").applyInArrow(lambda table: _compare(table, length), SPANS)

    copied = marks.filter(F.col("kind") == COPIED).select(
        "doc", "check", "start", (F.col("count") + F.lit(length - 1)).alias("size")
    )
    spans = copied.union(found).groupBy("doc", "check").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    whole = texts.join(spans, ["doc", "check"], "left").select(
        F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "text", "spans"
    )
    kind = docs.schema[key].dataType.simpleString()
    return whole.mapInArrow(
        partial(_remove, columns=[key, "n_bytes"]),
        f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary",
    )
