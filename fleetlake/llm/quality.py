"""Quality rules: repetition and length, then character n-gram perplexity.

The n-grams of every document are counted per language, and a smoothed model is
fitted to the counts.  A document is rejected when its loss under its language's
model is unusually high (noise, markup, other languages) or unusually low
(repetition, boilerplate) for that language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import ngrams
from fleetlake.llm.text import fingerprints, mix, slices, windows, words
from fleetlake.session import checkpoint_root

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Distances below and above the language's median loss at which a document is rejected, in
# interquartile ranges, set where labelled documents are told apart best; OTHER_BAND comes from all
# languages together.  Short texts vary more: at SHORT_BYTES the band is wider by the root of 2.
BANDS = {"de": (1.5, 1.9), "en": (2.7, 2.0), "es": (1.3, 5.7), "fr": (1.4, 2.4)}
OTHER_BAND = (1.9, 2.2)
SHORT_BYTES = 600
# Distinct n-grams that a task gathers before it passes their counts on.
GATHERED = 1 << 20


def _languages(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Each row's language as an index into the list of languages; null counts as an empty name."""
    coded = pc.fill_null(column.cast(pa.string()), "").dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language: ``lang``, ``gram``, ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(codes)), codes.astype(np.int32), counts], ["lang", "gram", "n"])
            found.clear()

        held = 0
        for batch in batches:
            rows, names = _languages(batch.column(1))
            for part in slices(batch.column(0)):
                codes = ngrams.grams(part.data, part.offsets)
                of_byte = np.repeat(rows[part.first : part.first + len(part)], np.diff(part.offsets))
                for lang in np.unique(of_byte):
                    distinct = np.unique(codes[of_byte == lang], return_counts=True)
                    found.setdefault(names[lang], []).append(distinct)
                    held += len(distinct[0])
                if held > GATHERED:
                    yield from summed()
                    held = 0
        yield from summed()

    counts = docs.select("text", "lang").mapInArrow(count, "lang string, gram int, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(counts: DataFrame) -> dict[str, list[ngrams.Level]]:
    """One smoothed model per language.  Each has at most ``64 ** ngrams.ORDER`` entries."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram")
        model = ngrams.fit(rows["gram"].to_numpy(), rows["n"].to_numpy())
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "model": [pickle.dumps(model)]})

    made = counts.groupBy("lang").applyInPandas(fit, "lang string, model binary").collect()
    return {row["lang"]: pickle.loads(row["model"]) for row in made}


def _repeated_words(marks: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words that lie in a window of three words found more than once there."""
    triples = windows(marks, 3)
    covered = np.zeros(len(marks), bool)
    if len(triples):
        triples = triples ^ mix(text[:-2].astype(np.uint64) + np.uint64(1))
        whole = np.flatnonzero(text[:-2] == text[2:])
        ordered = np.sort(triples[whole])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.minimum(np.searchsorted(twice, triples[whole]), len(twice) - 1)
            first = whole[twice[at] == triples[whole]]
            for k in range(3):
                covered[first + k] = True
    return np.bincount(text[covered], minlength=n_texts)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, models: dict[str, list[ngrams.Level]], key: str) -> DataFrame:
    """Each text's counts for the rules, its bytes, and its mean loss per byte (null when empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = [key, "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "loss"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, langs = _languages(batch.column(2))
            for part in slices(batch.column(1)):
                found = words(part)
                text = found.text
                data, edges = part.data.tobytes(), part.offsets
                inside = np.cumsum(np.bincount(found.start, minlength=len(data) + 1) - np.bincount(found.end, minlength=len(data) + 1))
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[edges])
                letters = (inside[:-1] > 0) & ((part.data & 0xC0) != 0x80)
                codes = ngrams.grams(part.data, edges)
                of_byte = np.repeat(rows[part.first : part.first + len(part)], np.diff(edges))
                loss = np.zeros(len(data))
                for lang in np.unique(of_byte):
                    own = np.flatnonzero(of_byte == lang)
                    loss[own] = -ngrams.score(shared.value[langs[lang]], codes[own])
                size = np.diff(edges)
                columns = [
                    found.counts, sums(letters), sums(np.isin(part.data, np.frombuffer(SYMBOLS, np.uint8))),
                    np.array([_repeated_lines(data[a:b]) for a, b in zip(edges, edges[1:])]),
                    _repeated_words(fingerprints(part, found), text, len(part)), size,
                ]
                yield pa.record_batch([
                    batch.column(0).slice(part.first, len(part)),
                    pa.array([langs[i] for i in rows[part.first : part.first + len(part)]], pa.string()),
                    *[pa.array(c.astype(np.int64)) for c in columns],
                    pa.array(sums(loss) / np.maximum(size, 1), mask=size == 0),
                ], names)

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{n} long" for n in names[2:-1])
    return docs.select(key, "text", "lang").mapInArrow(run, f"`{key}` {kind}, lang string, {counts}, loss double")


def judge_quality(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document's counts, ``loss``, ``base_failed`` and ``kept``.

    ``docs`` needs ``key``, ``text`` and ``lang``.  A null text has no words, and
    so fails the base rules; a null language is a language of its own.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure(docs, fit_models(count_ngrams(docs)), key).checkpoint()
    usual = measured.filter("loss is not null").groupBy("lang").agg(F.percentile_approx("loss", [0.25, 0.5, 0.75], 10000).alias("usual"))
    joined = measured.join(usual, "lang", "left")
    spread = F.greatest(F.col("usual")[2] - F.col("usual")[0], F.lit(0.01))
    distance = (F.col("loss") - F.col("usual")[1]) / spread / F.sqrt(1 + SHORT_BYTES / F.greatest("n_bytes", F.lit(1)))
    below, above = (F.lit(edge) for edge in OTHER_BAND)
    for lang, band in BANDS.items():
        below, above = (F.when(F.col("lang") == lang, edge).otherwise(other) for edge, other in zip(band, (below, above)))
    too_short = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    judged = joined.withColumn("base_failed", too_short | repeats)
    usual_loss = F.coalesce(distance.between(-below, above), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & usual_loss).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "loss"
    )
