"""Make the summary table agree with the lake.

The daily job never deletes a row, and nothing enforces the summary's keys, so rows can be
wrong, repeated, missing or left over from readings that are gone.  The repair compares
every day that the lake holds and rewrites those with a wrong row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.merge import VALUES
from fleetlake.operators.rollup import daily_rollup
from fleetlake.schemas import KEYS, SUMMARY_NAMES
from fleetlake.session import use_utc, work_dir
from fleetlake.sources.files import delete_folder
from fleetlake.sources.summary import clear_day, read_summary, write_daily

KEPT, WRITTEN, DROPPED = "kept", "written", "dropped"


def compare_summary(target: DataFrame, right: DataFrame) -> DataFrame:
    """What becomes of each key of two summaries: ``kept``, ``written`` or ``dropped``.

    ``right`` holds the right figures once for each key.  A row of the target is kept, its processing time
    included, when its key occurs once and its figures equal the right ones; a null equals nothing.
    """
    figures = [name for name in VALUES if name != "processed_at"]
    stored = target.groupBy(*KEYS).agg(
        F.count("*").alias("rows"), *[F.first(name).alias(f"old_{name}") for name in VALUES]
    )
    joined = right.withColumn("is_right", F.lit(True)).join(stored, KEYS, "full_outer")
    same = F.col("rows") == 1
    for name in figures:
        same = same & (F.col(name) == F.col(f"old_{name}"))
    action = (
        F.when(F.col("is_right").isNull(), F.lit(DROPPED))
        .when(F.coalesce(same, F.lit(False)), F.lit(KEPT))
        .otherwise(F.lit(WRITTEN))
    )
    labelled = joined.withColumn("action", action)
    processed = F.when(F.col("action") == KEPT, F.col("old_processed_at")).otherwise(F.col("processed_at"))
    return labelled.withColumn("processed_at", processed).select(*SUMMARY_NAMES, "action")


def repair_summary(
    spark: SparkSession, raw: DataFrame, target_path: str, run_time: datetime | None = None
) -> list[date]:
    """Repair the summary table at ``target_path`` by all readings of the lake; returns the days rewritten.

    Days without any reading in the lake can't be checked and stay as they are, as do all days whose rows
    are right.  A second run therefore changes nothing.
    """
    use_utc(spark)
    days = sorted(row["dt"] for row in raw.select("dt").distinct().collect())
    compared = compare_summary(read_summary(spark, target_path, days), daily_rollup(raw, run_time))
    # Stored aside first, because the write replaces the files that the comparison reads.
    aside = work_dir(spark, "repair")
    compared.write.parquet(aside)
    try:
        repaired = spark.read.parquet(aside)
        wrong = repaired.groupBy("dt").agg(
            F.count_if(F.col("action") != KEPT).alias("wrong"), F.count_if(F.col("action") != DROPPED).alias("left")
        )
        wrong = {row["dt"]: row["left"] for row in wrong.where("wrong > 0").collect()}
        rewritten = [day for day, left in wrong.items() if left]
        if rewritten:
            rows = repaired.where(F.col("dt").isin(rewritten) & (F.col("action") != DROPPED))
            write_daily(rows.select(*SUMMARY_NAMES), target_path)
        for day in set(wrong) - set(rewritten):
            clear_day(spark, target_path, day)
        return sorted(wrong)
    finally:
        delete_folder(spark, aside)
