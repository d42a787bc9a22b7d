"""Byte-level BPE encoding and decoding in linear time.

A piece of text is encoded left to right: take the longest token that starts
here, keep it if it can follow the token before it, else try its next shorter
prefix, and step back when none is left.  Two tokens can be neighbours exactly if
merging their joined bytes gives the two of them again; that is remembered per
pair.  The result equals merging pairs in rank order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_ids

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import slices

# How texts are cut into pieces before merging, as the vocabulary expects.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Bounds of each Python process's stores; an emptied store changes no result.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 400_000
DECODED_ROWS = 256
# A space beside other white space, which then may share a piece with it.
BROKEN_SPACE = re.compile(r" \s")


def read_ranks(path: str | None = None) -> tuple[bytes, ...]:
    """The tokens of a rank file, by id; the default file lies in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("token ids must run from 0 without gaps")
    return tuple(ranks[i] for i in range(len(ranks)))


class Encoder(dict):
    """Encodes texts with one vocabulary.

    As a dictionary it maps a word to the token ids of the word with a space
    before it, packed as little-endian 32-bit integers.  Most of a text is such
    words, and each is encoded only when first seen.
    """

    def __init__(self, tokens: tuple[bytes, ...]):
        super().__init__()
        self.pieces = regex.compile(PIECES)
        self.sizes = [len(t) for t in tokens]
        texts = [t.decode("latin-1") for t in tokens]
        self.ids = {t: i for i, t in enumerate(texts)}
        self.finder = ahocorasick.Automaton()
        for i, t in enumerate(texts):
            self.finder.add_word(t, (i, len(t) - 1))
        self.finder.make_automaton()
        self.shorter = [next((self.ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.ids), -1) for t in texts]
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = [None] * len(texts)
        self.neighbours: dict[int, bool] = {}
        for i, t in enumerate(texts):
            for k in range(1, len(t)):
                left, right = self.ids.get(t[:k], i), self.ids.get(t[k:], i)
                if left < i and right < i and self._hold(left, right):
                    self.merged[left, right] = i
                    self.parts[i] = (left, right)
                    break

    def _hold(self, left: int, right: int) -> bool:
        """Whether no merge across their border comes before those that made the two tokens."""
        limit = len(self.sizes)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left > right:  # undo the later merge of the two
                if self.parts[left] is None:
                    return True
                limit, left = left, self.parts[left][1]
            else:
                if self.parts[right] is None:
                    return True
                limit, right = right + 1, self.parts[right][0]

    def encode_piece(self, text: str) -> list[int]:
        """The token ids of one piece, given as bytes mapped to Latin-1."""
        if text in self.ids:
            return [self.ids[text]]
        sizes, shorter, neighbours, many = self.sizes, self.shorter, self.neighbours, len(self.sizes)
        if len(neighbours) > REMEMBERED_PAIRS:
            neighbours.clear()
        # Ends ascend, so the longest token of each start is the last one stored.
        longest = {end - back: token for end, (token, back) in self.finder.iter(text)}
        out: list[int] = []
        closed: set[int] = set()  # places from which the rest can't be encoded
        place, token, last, total = 0, longest[0], -1, len(text)
        while True:
            end = place + sizes[token]
            fits = end not in closed
            if fits and last >= 0:
                pair = last * many + token
                fits = neighbours.get(pair)
                if fits is None:
                    fits = neighbours[pair] = self._hold(last, token)
            if fits:
                out.append(token)
                if end == total:
                    return out
                place, last, token = end, token, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                closed.add(place)
                token = out.pop()
                last = out[-1] if out else -1
                place -= sizes[token]

    def pack(self, text: str) -> bytes:
        """The packed token ids of a text, piece by piece."""
        ids: list[int] = []
        for piece in self.pieces.findall(text):
            ids += self.encode_piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
        return pack_ids(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        head = next(self.pieces.finditer(f" {word}"))[0]
        if 1 < len(head) <= len(word):  # punctuation follows: the bare word is worth keeping too
            ids = self[head[1:]] + self.pack(f" {word}"[len(head) :])
        else:
            ids = self.pack(f" {word}")
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The packed token ids of a whole text.

        Where each space has other characters around it, no piece reaches over the
        start of a space, so the text can be taken word by word.
        """
        if BROKEN_SPACE.search(text):
            return self.pack(text)
        first, *rest = text.split(" ")
        return self.pack(first) + b"".join(map(self.__getitem__, rest))


@cache
def encoder(path: str | None) -> Encoder:
    """One encoder per Python process."""
    return Encoder(read_ranks(path))


@cache
def _token_bytes(path: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, where each token begins there, and its length."""
    tokens = read_ranks(path)
    sizes = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode_ids(column: pa.Array, path: str | None = None) -> pa.Array:
    """The bytes that each row of packed token ids stands for."""
    joined, begins, sizes = _token_bytes(path)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, data = column.buffers()
    edges = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1] // 4
    ids = np.frombuffer(data, "<u4")[edges[0] : edges[-1]] if data else np.empty(0, "<u4")
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])
    source = np.arange(ends[-1]) + np.repeat(begins[ids] - ends[:-1], sizes[ids])
    rows = [None, pa.py_buffer(ends[edges - edges[0]].astype(np.int64)), pa.py_buffer(joined[source])]
    return pa.Array.from_buffers(pa.large_binary(), len(column), rows).cast(pa.binary())


def encode_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Encode every whole text: ``key``, ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.  Special
    tokens are not recognised; a null or empty text has no tokens.  ``path`` names a
    rank file that every executor can open.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path)
        for batch in batches:
            for part in slices(batch.column(1)):
                data, edges = part.data.tobytes(), part.offsets.tolist()
                ids = [known.encode(data[a:b].decode()) for a, b in zip(edges, edges[1:])]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                keys = batch.column(0).slice(part.first, len(part))
                yield pa.record_batch([keys, counts, pa.array(ids, pa.binary())], [key, "n_tokens", "ids"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Replace the ``ids`` of each row by ``bytes``, the UTF-8 text they stand for; other columns stay."""
    others = [c for c in encoded.columns if c != "ids"]
    rows = encoded.select(*others, "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                yield pa.record_batch([*part.columns[:-1], decode_ids(part.columns[-1], path)], [*others, "bytes"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(decode, ", ".join([*fields, "bytes binary"]))
