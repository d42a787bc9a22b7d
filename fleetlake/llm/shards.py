"""Deal documents out to shards by jump consistent hashing.

The key and the number of shards alone decide a row's shard.  Appending a
shard moves only the rows that go into the new one, about one in ``shards + 1``,
and no table of ring positions has to be kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.running import running_total
from fleetlake.session import checkpoint_root

RECORD_OVERHEAD = 16
STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key among ``shards``.

    Each key walks through the shard counts at which it would move, drawn from
    a generator seeded by the key, and stays at the last one below ``shards``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its key column, which may have any type; null is a key too."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard, its place there, and its shard once one more is appended.

    Returns ``key``, ``size`` (UTF-8 bytes and 16 for the record), ``text_crc32``,
    ``law``, ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard``.  A null text counts as empty.  Rows that repeat a key share
    its shard and take a slot each.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    ).checkpoint()
    ranked = running_total(placed, "shard", F.xxhash64(F.col(key), F.lit("slot")), key, F.lit(1).cast("long"), "rank")
    return ranked.select(
        key, "size", "text_crc32", "law", "shard", (F.col("rank") - 1).alias("slot"), "grown_shard"
    )
