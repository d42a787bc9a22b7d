"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what has a fixed form.  A character tagger, trained here on
generated examples, finds further forms such as phone numbers without a country
code.  It reads every text in overlapping windows and takes each character's tag
from the window in which the character lies furthest from an edge.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tagger import Tagger
from fleetlake.llm.text import Slice, slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
# A part of an IP address: 0 to 255, with any number of zeros before it.
OCTET = re.compile(r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

CORE, MARGIN = 256, 16
WINDOWS = 2048
# Size of the generated training set, and the tagger's training steps.
EXAMPLES, EXAMPLE_CHARS, TURNS = 8192, 64, 600

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: int, found: str) -> bool:
    """Whether a number of this kind can exist; addresses always can."""
    digits = re.sub("[^0-9]", "", found)
    if KINDS[kind] == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(map(OCTET.fullmatch, parts))
    if KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return KINDS[kind] != "phone" or 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@`` so that long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Everything of a fixed form, by start and then kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def _fold_characters() -> np.ndarray:
    """Symbol of each ASCII character; the last place is for all others, and 0 parts texts."""
    table = np.full(129, 44, np.uint8)
    for letter in range(26):
        table[[65 + letter, 97 + letter]] = 1 + letter
    table[48:58] = 27
    for place, kind in enumerate(("@", ".", "-", "+", "(", ")", " ", "\t\n\r", "_%", ",;:!?", "/", "#*$&|<>="), 28):
        table[[ord(c) for c in kind]] = place
    table[128] = 43
    return table


SYMBOLS = _fold_characters()


def examples(n: int, size: int = EXAMPLE_CHARS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Generated texts and their tags, as arrays (size, n); every name and number is made up."""
    draw = random.Random(seed)
    number = lambda k: "".join(draw.choices("0123456789", k=k))
    word = lambda: "".join(draw.choices("etaoinshrdlucmfwypvbgkjqxzéü", range(28, 0, -1), k=draw.randint(1, 11)))
    name = lambda: "".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 10)))

    def card() -> str:
        digits = number(15)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return draw.choice(("", "-", " ")).join(digits[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        area, rest = number(3), (number(3), number(4))
        return draw.choice((
            f"+{draw.randint(1, 99)} ({area}) {'-'.join(rest)}", f"({area}) {'-'.join(rest)}", f"+{number(2)} {number(3)} {number(6)}",
            "-".join((area, *rest)),
        ))

    made = (
        lambda: f"{name()}{draw.choice(('', '.', '_'))}{number(draw.randint(0, 2))}@{name()}{number(draw.randint(0, 1))}.{draw.choice(('example.com', 'org', 'net', 'com'))}",
        lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        card,
        phone,
    )
    plain = (
        lambda: number(draw.randint(1, 12)), lambda: number(16), lambda: number(16), lambda: number(16),
        lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(1)}.{number(1)}.{number(1)}",
        lambda: f"{number(2)}.{number(2)}", lambda: f"({number(4)})", lambda: f"{name()}@", lambda: f"{number(3)}-{number(3)}",
    )
    texts, tags = np.zeros((size, n), np.uint8), np.zeros((size, n), np.uint8)
    for column in range(n):
        text, marks = "", []
        while len(text) < size:
            roll = draw.random()
            kind = draw.randrange(4) if roll < 0.12 else None
            part = made[kind]() if kind is not None else draw.choice(plain)() if roll < 0.25 else word()
            marks += [0 if kind is None else kind + 1] * len(part)
            gap = draw.choices((" ", ", ", ". ", "\n", " | ", "*** "), (20, 2, 2, 1, 1, 1))[0]
            text, marks = text + part + gap, marks + [0] * len(gap)
        shift = draw.randrange(len(text) - size + 1)
        codes = np.array([min(ord(c), 128) for c in text[shift : shift + size]])
        texts[:, column], tags[:, column] = SYMBOLS[codes], marks[shift : shift + size]
    return texts, tags


def train_tagger() -> Tagger:
    """The tagger fitted to the generated examples; the same on every run."""
    tagger = Tagger(45, 1 + len(KINDS))
    tagger.fit(*examples(EXAMPLES), TURNS)
    return tagger


def tag_stream(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """The tag of every symbol of a long row, read in overlapping windows."""
    n = -(-len(symbols) // CORE)
    padded = np.zeros(n * CORE + 2 * MARGIN, np.uint8)
    padded[MARGIN : MARGIN + len(symbols)] = symbols
    views = np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * MARGIN)[::CORE]
    out = np.empty((n, CORE), np.uint8)
    for first in range(0, n, WINDOWS):
        part = np.ascontiguousarray(views[first : first + WINDOWS].T)
        out[first : first + WINDOWS] = tagger.decode(part)[MARGIN:-MARGIN].T
    return out.reshape(-1)[: len(symbols)]


def _tagged_spans(tags: np.ndarray, text: str, offset: int, known: list[Span]) -> list[Span]:
    """Runs of one tag in a text that can be of their kind and don't touch a known span."""
    own = tags[offset : offset + len(text)]
    edges = np.flatnonzero(np.diff(own, prepend=0, append=0))
    out = []
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        kind = int(own[start]) - 1
        found = text[start:end]
        start, end = start + len(found) - len(found.lstrip(" .,-")), end - (len(found) - len(found.rstrip(" .,-(")))
        if kind < 0 or end <= start or (kind == 0 and not DOMAIN.fullmatch(text[start:end].rpartition("@")[2])):
            continue
        if kind == 0 and "@" not in text[start:end]:
            continue
        if _valid(kind, text[start:end]) and not any(a < end and start < b for a, _, b in known):
            out.append((start, kind, end))
    return out


def find_spans(part: Slice, tagger: Tagger) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text of a slice with its spans of fixed form and those that the tagger adds."""
    data = part.data.tobytes()
    points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    edges = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    stream = np.insert(SYMBOLS[np.minimum(points, 128)], edges[1:-1], 0)
    tags = tag_stream(tagger, stream) if len(stream) else stream
    marked = np.concatenate([[0], np.cumsum(tags > 0)])
    for row, (a, b) in enumerate(zip(part.offsets.tolist(), part.offsets[1:].tolist())):
        text = data[a:b].decode()
        known = pattern_spans(text)
        start = int(edges[row]) + row
        more = _tagged_spans(tags, text, start, known) if marked[start + len(text)] > marked[start] else []
        yield text, known, more


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's ``spans`` by start: kind, start, end (exclusive, in code points), and whether a pattern found it.

    A null or empty text has none.
    """
    tagger = train_tagger()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                spans = []
                for _, known, more in find_spans(part, tagger):
                    fixed = set(known)
                    spans.append([(KINDS[k], a, b, (a, k, b) in fixed) for a, k, b in sorted(known + more)])
                yield pa.record_batch([batch.column(0).slice(part.first, len(part)), pa.array(spans, kind)], [key, "spans"])

    of_key = docs.schema[key].dataType.simpleString()
    spans = "array<struct<kind:string,start:long,end:long,fixed:boolean>>"
    return docs.select(key, text).mapInArrow(run, f"`{key}` {of_key}, spans {spans}")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with each piece of personal data replaced by its kind, such as ``<email>``; null stays null."""
    tagger = train_tagger()
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(place)):
                rows = batch.slice(part.first, len(part))
                clean = []
                for whole, known, more in find_spans(part, tagger):
                    out, done = [], 0
                    for start, kind, end in sorted(known + more):
                        if start >= done:
                            out += [whole[done:start], f"<{KINDS[kind]}>"]
                        done = max(done, end)
                    clean.append("".join([*out, whole[done:]]))
                missing = rows.column(place).is_null().to_numpy(zero_copy_only=False)
                columns = [*rows.columns]
                columns[place] = pa.array(clean, pa.string(), mask=missing)
                yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def summarize(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the spans of fixed form, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["fixed"])
    return found.select(
        key, *map(count, KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
