"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
passes on; the last returns their token ids.  Each result is stored before the next
stage reads it, so a lost executor costs at most one stage's work.

Quality rules and mixing tell rows apart by a fingerprint of all their columns, so that documents
without an id, or that share one, are handled like any others.  Removing near duplicates leaves one row for each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, mixing, neardup, personal, quality
from fleetlake.session import work_dir


ROW = "_row"


def marked(docs: DataFrame) -> DataFrame:
    """The documents with each row's fingerprint, which tells a null from a missing column beside it."""
    return docs.withColumn(ROW, F.xxhash64(*docs.columns, *[F.col(name).isNull() for name in docs.columns]))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    rows = marked(docs)
    kept = quality.judge_quality(rows, ROW).filter("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that share an id count as one document.  Those without an id can't be grouped and all stay.
    """
    kept = neardup.group_near_duplicates(docs).filter("kept").select("doc_id")
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return single.union(docs.filter("doc_id is null"))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, which may be never."""
    rows = marked(docs)
    times = mixing.mix_documents(rows, key=ROW).filter("times > 0").groupBy(ROW).agg(F.sum("times").cast("int").alias("times"))
    taken = rows.dropDuplicates([ROW]).join(times, ROW)
    return taken.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("times")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("personal data", redact),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
