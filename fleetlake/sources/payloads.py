"""Stored request bodies as payload rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.files import empty_files

# Tasks that a read is split into at most, or four for each core if that is more.
MOST_TASKS = 1000


def read_payloads(spark: SparkSession, folder: str, suffix: str = ".json") -> DataFrame:
    """One payload row per stored body file ``<batch_id>.json`` in ``folder``.

    ``batch_id`` is the file name without its ending, ``received_at`` the
    file's modification time (as precise as the store keeps it) and ``body``
    the whole file decoded as UTF-8, byte for byte.  Bytes that are no UTF-8, as in an
    upload cut inside a character, become replacement characters.  Nothing is parsed here.
    Files are read whole by the binary file source, which packs some thirty small
    files into each task; ``MOST_TASKS`` keeps millions of files from becoming
    a hundred thousand tasks.  That source skips empty files, so they are found by their length
    in the folder listing and added as empty bodies.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
    files = files.coalesce(max(MOST_TASKS, 4 * spark.sparkContext.defaultParallelism))
    stem = r"([^/]+)" + suffix.replace(".", r"\.") + "$"
    bodies = files.select(
        F.regexp_extract(F.col("path"), stem, 1).alias("batch_id"),
        F.col("modificationTime").cast("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    empty = empty_files(spark, folder, suffix)
    if not empty:
        return bodies
    rows = [(name[: -len(suffix)], ms, "") for name, ms in empty]
    blanks = spark.createDataFrame(rows, "batch_id STRING, ms BIGINT, body STRING").select(
        "batch_id", F.timestamp_millis(F.col("ms")).alias("received_at"), "body"
    )
    return bodies.unionByName(blanks)
