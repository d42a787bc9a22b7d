"""The summary table: Parquet partitioned by ``dt`` and clustered by ``device_id``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import SUMMARY, SUMMARY_NAMES, enforce_summary_schema
from fleetlake.sources.files import day_folders, exists


def write_daily(summary: DataFrame, path: str) -> None:
    """Store summary rows, replacing exactly the days present in them.

    Rows are range-partitioned on ``(dt, device_id)`` and sorted within each
    file, so a day is spread over many tasks (never one task per day) and
    each file covers its own range of devices, which Parquet statistics can
    skip.  Dynamic partition overwrite replaces only the days written; the
    table is created on first use.  A null in a required column fails the
    write before anything is committed.
    """
    (
        enforce_summary_schema(summary)
        .repartitionByRange("dt", "device_id")
        .sortWithinPartitions("dt", "device_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def clear_day(spark: SparkSession, path: str, day: date) -> None:
    """Overwrite a day of the table with no rows."""
    spark.createDataFrame([], SUMMARY).drop("dt").write.mode("overwrite").parquet(f"{path.rstrip('/')}/dt={day}")


def read_summary(spark: SparkSession, path: str, days: list[date] | None = None) -> DataFrame:
    """The summary table, or only the given days' partitions; empty when missing."""
    if not exists(spark, path):
        return spark.createDataFrame([], SUMMARY)
    if days is None:
        df = spark.read.parquet(path)
    else:
        wanted = set(days)
        folders = [p for d, p in day_folders(spark, path) if d in wanted]
        if not folders:
            return spark.createDataFrame([], SUMMARY)
        df = spark.read.option("basePath", path).parquet(*folders)
    return df.select(*[F.col(c) for c in SUMMARY_NAMES])
