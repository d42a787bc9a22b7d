"""Upserting daily summaries into the summary table on ``(dt, device_id)``.

Parquet tables have no ``MERGE``, so the merge is expressed with joins: a
matched target row takes the source's five non-key values whole (nothing
accumulates), an unmatched source row is inserted, and every other target row
is kept as it was.  No row is ever deleted.  Keys compare exactly, and a key
that occurs twice in the target is updated twice.

All joins are on both keys, so the shuffle spreads over devices rather than
sending a whole day to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.schemas import KEYS, SUMMARY_NAMES

VALUES = [c for c in SUMMARY_NAMES if c not in KEYS]
UPDATE, INSERT, KEEP = "update", "insert", "keep"


def merge_match(target: DataFrame, source: DataFrame) -> DataFrame:
    """Label each source row ``update`` (its key is in the target) or ``insert``."""
    target_keys = target.select(*KEYS).distinct().withColumn("_matched", F.lit(True))
    return (
        source.join(target_keys, KEYS, "left")
        .select(
            *SUMMARY_NAMES,
            F.when(F.col("_matched"), F.lit(UPDATE)).otherwise(F.lit(INSERT)).alias("action"),
        )
    )


def merge_update(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows whose key is in the source, carrying the source's figures.

    One output row per matching target row, so a repeated key gives repeated
    identical rows.
    """
    return target.select(*KEYS).join(source, KEYS, "inner").select(*SUMMARY_NAMES)


def merge_insert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows whose key the target does not hold."""
    return source.join(target.select(*KEYS), KEYS, "left_anti").select(*SUMMARY_NAMES)


def merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target after the merge, each row labelled ``update``, ``insert`` or ``keep``.

    One full outer join on the keys does all three cases in a single shuffle.
    """
    src = source.select(
        *KEYS, *[F.col(c).alias(f"_s_{c}") for c in VALUES], F.lit(True).alias("_in_source")
    )
    tgt = target.select(*SUMMARY_NAMES, F.lit(True).alias("_in_target"))
    joined = tgt.join(src, KEYS, "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    return joined.select(
        *KEYS,
        *[F.when(in_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES],
        F.when(in_source & in_target, F.lit(UPDATE))
        .when(in_source, F.lit(INSERT))
        .otherwise(F.lit(KEEP))
        .alias("action"),
    ).select(*SUMMARY_NAMES, "action")


def merge_upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """The whole target after upserting the source into it."""
    return merge_actions(target, source).select(*SUMMARY_NAMES)
