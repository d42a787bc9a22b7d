"""The operators applied to a folder of tables, with the settings used in production.

Each function takes ``(spark, tables_dir)``; the folder holds ``documents``,
``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    bpe,
    embeddings,
    html,
    likelihood,
    mixing,
    neardup,
    personal,
    quality,
    repeats,
    shards,
    urls,
    whitening,
)

SHARDS = 40
# Documents are near duplicates when their shingle sets share this part of their union.
NEAR_PERCENT = 85


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-likelihood under a network trained on all of them."""
    return likelihood.score_documents(table(spark, tables_dir, "documents"))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(table(spark, tables_dir, "pages"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards by jump consistent hashing of their id."""
    return shards.shard_documents(table(spark, tables_dir, "documents"), SHARDS)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by boosted trees."""
    return urls.judge_urls(table(spark, tables_dir, "pages"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts per kind and all spans."""
    return personal.summarize(personal.find_personal_data(table(spark, tables_dir, "documents")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return neardup.group_near_duplicates(table(spark, tables_dir, "documents"), NEAR_PERCENT)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document kept or rejected by the quality rules, with the counts they rest on."""
    return quality.judge_quality(table(spark, tables_dir, "documents"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding vector's number of near duplicates and its group."""
    return embeddings.link_embeddings(table(spark, tables_dir, "embeddings"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    mixed = mixing.mix_documents(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"))
    decoded = bpe.decode_documents(encoded.withColumn("ids_sha256", F.sha2("ids", 256)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to documents of smaller ids, and a digest of what remains."""
    kept = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding vector on the 16 leading components of their covariance."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))
