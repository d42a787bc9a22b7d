"""Merge the raw lake's many small files into few large ones.

All days are merged by one job into a hidden folder beside them, and counted there.  Then
each day's old folder is set aside and its merged files take its place.  Every step is a rename, so
at any moment each line is in the lake, the merged folder or the folder set aside, and the next run
finishes what an interrupted one began.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import use_utc
from fleetlake.sources.files import child_names, day_folders, delete_folder, exists, move

FILE_BYTES = 128 << 20
# Names that start with an underscore are hidden from every reader of the lake.
MERGED, REPLACED = "_merged-", "_replaced-"


def _lines(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    """The lines of some day folders as stored, with the file that holds each."""
    lines = spark.read.option("basePath", base).option("lineSep", "\n").text(folders) if folders else None
    if lines is None or "dt" not in lines.columns:
        return spark.createDataFrame([], "dt DATE, value STRING, file STRING")
    return lines.select(F.col("dt").cast("date").alias("dt"), "value", F.col("_metadata.file_path").alias("file"))


def _count(spark: SparkSession, base: str) -> DataFrame:
    """Each day's data files, lines and bytes."""
    lines = _lines(spark, base, [path for _, path in day_folders(spark, base)])
    by_file = lines.groupBy("dt", "file").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("value") + F.lit(1)).alias("bytes")
    )
    return by_file.groupBy("dt").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    )


def _move_in(spark: SparkSession, merged_day: str, day: str) -> None:
    for file in child_names(spark, merged_day):
        if not file.startswith("."):  # checksums, which a local file system moves by itself
            move(spark, f"{merged_day}/{file}", f"{day}/{file}")


def _finish_earlier_runs(spark: SparkSession, base: str) -> None:
    """Bring in the merged files of days whose old files an interrupted run had already set aside.

    Days it had not come to are as they were, and are merged anew.
    """
    for run in [name for name in child_names(spark, base) if name.startswith(MERGED)]:
        replaced = run.replace(MERGED, REPLACED)
        for _, merged_day in day_folders(spark, f"{base}/{run}"):
            name = merged_day.rsplit("/", 1)[1]
            if exists(spark, f"{base}/{replaced}/{name}"):
                _move_in(spark, merged_day, f"{base}/{name}")


def compact_raw(
    spark: SparkSession, lake_root: str, prefix: str = "raw", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Merge each arrival day's files into files of about ``file_bytes``, without changing a line.

    Returns ``dt``, ``files_before``, ``files_after`` and ``lines`` for each day folder with data.  Days that
    already have few enough files are left alone, as are other prefixes.  No ingest may write to the
    lake's days meanwhile.  The replaced files stay under ``<prefix>/_replaced-<run>`` until
    the lake's owner removes them.
    """
    use_utc(spark)
    base = f"{lake_root.rstrip('/')}/{prefix}"
    _finish_earlier_runs(spark, base)
    before = {row["dt"]: row for row in _count(spark, base).collect()}
    wanted = {day: -(-row["bytes"] // file_bytes) for day, row in before.items()}
    crowded = [day for day, row in before.items() if row["files"] > wanted[day]]
    after = dict(before)
    if crowded:
        run = uuid.uuid4().hex
        merged = f"{base}/{MERGED}{run}"
        folders = [path for day, path in day_folders(spark, base) if day in crowded]
        files = spark.createDataFrame([(day, wanted[day]) for day in crowded], "dt DATE, files BIGINT")
        # Each of a day's new files takes the lines of one hash value, so a large day is written by many tasks.
        lines = _lines(spark, base, folders).join(F.broadcast(files), "dt")
        part = F.pmod(F.xxhash64("file", "value"), F.col("files"))
        lines = lines.repartition(sum(wanted[day] for day in crowded), "dt", part)
        lines.select("dt", "value").write.partitionBy("dt").option("lineSep", "\n").text(merged)
        after |= {row["dt"]: row for row in _count(spark, merged).collect()}
        if any(after[day]["lines"] != before[day]["lines"] for day in crowded):
            delete_folder(spark, merged)
            raise RuntimeError("the lake changed while its files were being merged; nothing was replaced")
        for _, merged_day in day_folders(spark, merged):
            name = merged_day.rsplit("/", 1)[1]
            move(spark, f"{base}/{name}", f"{base}/{REPLACED}{run}/{name}")
            _move_in(spark, merged_day, f"{base}/{name}")
        delete_folder(spark, merged)
    rows = [(day, row["files"], after[day]["files"], row["lines"]) for day, row in sorted(before.items())]
    return spark.createDataFrame(rows, "dt DATE, files_before BIGINT, files_after BIGINT, lines BIGINT")
