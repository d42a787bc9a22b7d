"""The daily job: roll up arrival days and upsert them into the summary table.

For each processed day the job scans only that day of the lake, rolls it up
per device, merges the result with only that day's partition of the target,
and rewrites only the days that have source rows.  Reruns are safe: a rerun
replaces the same figures and changes only ``processed_at``.

The merged days are stored under the shared checkpoint folder before the
write, and removed after it.  That fixes the report (counted against the target as it was before
the run), cuts the lineage back to the raw scan, and lets the summary write
read the merge result instead of recomputing it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.merge import INSERT, UPDATE, merge_actions
from fleetlake.operators.rollup import daily_rollup, filter_day, filter_days
from fleetlake.schemas import REPORT, SUMMARY_NAMES
from fleetlake.session import as_date, use_utc, work_dir
from fleetlake.sources.files import delete_folder
from fleetlake.sources.lake import require_day_bounds, scan_raw
from fleetlake.sources.summary import read_summary, write_daily


def run_time_now() -> datetime:
    """The run time of a job started now, in UTC."""
    return datetime.now(timezone.utc)


def default_process_date(run_time: datetime) -> date:
    """Yesterday in UTC at the run time."""
    return run_time.astimezone(timezone.utc).date() - timedelta(days=1)


def resolve_env(env: str | None) -> str:
    """Environment label: lower-cased as given, not trimmed; None means dev."""
    return "dev" if env is None else env.lower()


def upsert_days(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    days: list[date],
) -> dict[date, tuple[int, int]]:
    """Merge summary rows of the given days into the table at ``target_path``.

    Returns ``{day: (inserted, updated)}`` for the days with source rows.
    Only those days' partitions are rewritten; others keep their files.
    Source rows of days not listed are ignored.
    """
    target = read_summary(spark, target_path, days)
    # Only the listed days of the target are read, so only those days of the
    # source may be merged: any other day would be rewritten without its rows.
    source = source.where(F.col("dt").isin(days))
    # The merged days are stored aside first, because the write replaces files they come from.
    aside = work_dir(spark, "merged")
    merge_actions(target, source).write.parquet(aside)
    try:
        return _write_merged(spark.read.parquet(aside), target_path)
    finally:
        delete_folder(spark, aside)


def _write_merged(merged: DataFrame, target_path: str) -> dict[date, tuple[int, int]]:
    """Write the days with inserted or updated rows; returns both counts for each."""
    counts = (
        merged.where(F.col("action") != "keep")
        .groupBy("dt")
        .agg(
            F.count_if(F.col("action") == INSERT).alias("inserted"),
            F.count_if(F.col("action") == UPDATE).alias("updated"),
        )
        .collect()
    )
    changed = {row["dt"]: (row["inserted"], row["updated"]) for row in counts}
    if changed:
        write_daily(merged.where(F.col("dt").isin(list(changed))).select(*SUMMARY_NAMES), target_path)
    return changed


def lake_or_frame(
    spark: SparkSession, raw: DataFrame | str, first: date, last: date, prefix: str = "raw"
) -> DataFrame:
    """Readings of the days ``first`` to ``last``: scanned from a lake root, or a given frame."""
    if isinstance(raw, str):
        return scan_raw(spark, raw, first, last, prefix)
    return filter_days(raw, first, last)


def _report(spark, days, changed, env, job_id) -> DataFrame:
    rows = []
    for day in days:
        inserted, updated = changed.get(day, (0, 0))
        rows.append((day, resolve_env(env), job_id, inserted + updated, inserted, updated))
    return spark.createDataFrame(rows, REPORT)


def run_daily(
    spark: SparkSession,
    raw: DataFrame | str,
    target_path: str,
    day: date | str | None = None,
    run_time: datetime | None = None,
    env: str | None = None,
    job_id: str | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Roll up one arrival day and upsert it into the summary table.

    ``raw`` is a lake root (only the day's folder is read) or any readings
    frame with a ``dt`` column (the day filter is pushed to its scan).  The day defaults
    to yesterday in UTC at ``run_time``, which defaults to now.  Returns the
    one-row run report; a day without surviving readings changes nothing and
    reports zeros.
    """
    use_utc(spark)
    run_time = run_time or run_time_now()
    day = as_date(day) if day is not None else default_process_date(run_time)
    source = daily_rollup(lake_or_frame(spark, raw, day, day, prefix), run_time)
    changed = upsert_days(spark, source, target_path, [day])
    return _report(spark, [day], changed, env, job_id)


def backfill_range(
    spark: SparkSession,
    raw: DataFrame | str,
    target_path: str,
    first: date | str | None,
    last: date | str | None,
    run_time: datetime | None = None,
    env: str | None = None,
    job_id: str | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Reprocess the arrival days ``first`` to ``last`` in one job.

    Days do not share keys, so one rollup over the range and one merge equal
    running the daily job once per day in order with the same run time.
    Returns one report row per day of the range.
    """
    use_utc(spark)
    first, last = require_day_bounds(first, last)
    run_time = run_time or run_time_now()
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    source = daily_rollup(lake_or_frame(spark, raw, first, last, prefix), run_time)
    changed = upsert_days(spark, source, target_path, days)
    return _report(spark, days, changed, env, job_id)


def run_report(
    target: DataFrame,
    raw: DataFrame | str,
    day: date | str,
    env: str | None = None,
    job_id: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """The report a daily run of ``day`` would give, without writing anything.

    ``inserted`` counts source rows whose key is not in the target,
    ``updated`` the target rows whose key is in the source (each occurrence).
    """
    day = as_date(day)
    source = daily_rollup(lake_or_frame(target.sparkSession, raw, day, day), run_time)
    merged = merge_actions(filter_day(target, day), source)
    counts = merged.agg(
        F.count_if(F.col("action") == INSERT).alias("inserted"),
        F.count_if(F.col("action") == UPDATE).alias("updated"),
    )
    return counts.select(
        F.lit(day).alias("process_date"),
        F.lit(resolve_env(env)).alias("env"),
        F.lit(job_id).cast("string").alias("job_id"),
        (F.col("inserted") + F.col("updated")).alias("affected_rows"),
        F.col("inserted"),
        F.col("updated"),
    )
