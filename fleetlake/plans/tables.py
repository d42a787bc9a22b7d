"""Every fleetlake job run over a folder of the project's Parquet tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``payloads``, ``readings``, ``device_metrics_agg`` and ``etl_runs`` as
``<name>.parquet``, and returns a DataFrame.  ``readings`` stands for the raw
lake, ``device_metrics_agg`` for the summary table as the last runs left it.
Jobs that write (ingest, the daily job, the summary table) write into a new
folder under the session's checkpoint root and return what they read back.

The parameters below fix the days and the run time these jobs use.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import functions as fn
from fleetlake import operators as ops
from fleetlake.plans import daily, end_to_end, ingest, recovery, repair, schedule
from fleetlake import schemas
from fleetlake.session import use_utc, work_dir
from fleetlake.sources import history, lake, summary
from fleetlake.sources.files import delete_folder

# Run time stamped on rolled-up rows: just after the tables' last day.
RUN_TIME = datetime(2024, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
# The day a single daily run processes.
PROCESS_DAY = date(2024, 5, 15)
# The days a backfill reprocesses.
BACKFILL_FIRST, BACKFILL_LAST = date(2024, 5, 1), date(2024, 5, 31)
# The day bounds of a bounded raw read.
BOUND_FIRST, BOUND_LAST = date(2024, 5, 10), date(2024, 5, 16)
# Labels of a single daily run's report.
REPORT_ENV, REPORT_JOB_ID = "prod", "daily-2024-05-15"
# A lake folder prefix and the bounds that take in a whole lake.
PREFIX = "raw"
ALL_DAYS = (date(1970, 1, 1), date(9999, 12, 31))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload rows, spread over the cluster's cores when they arrive in fewer splits.

    Parsing bodies costs far more than reading them, so a small table of big
    bodies stored in one split is worth a round-robin shuffle; a table that
    already arrives in many splits is left as it is.
    """
    df = _table(spark, tables_dir, "payloads").select("batch_id", "received_at", "body")
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lake as a table: device_id, ts, value, dt."""
    return _table(spark, tables_dir, "readings").select("device_id", "ts", "value", "dt")


def target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table as the last runs left it."""
    return _table(spark, tables_dir, "device_metrics_agg")


def _staged_target(spark: SparkSession, tables_dir: str) -> str:
    """The given summary rows stored as a summary table in a new folder."""
    path = work_dir(spark, "device_metrics_agg")
    summary.write_daily(target(spark, tables_dir), path)
    return path


# -- ingest ---------------------------------------------------------------

def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every usable body, coerced, with its ok flag."""
    return ops.validate_readings(payloads(spark, tables_dir))


def reject_invalid_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload rows rejected as invalid (unusable body or any bad reading)."""
    return ops.reject_invalid_batches(ops.check_payloads(payloads(spark, tables_dir)))


def reject_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload rows refused for an empty list of readings."""
    return ops.reject_empty_batches(ops.check_payloads(payloads(spark, tables_dir)))


def flatten_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading of each accepted payload, with its arrival day."""
    return ops.flatten_batches(ops.check_payloads(payloads(spark, tables_dir)))


def ingest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt per payload row: status, lake key and readings accepted."""
    return ops.ingest_receipts(ops.check_payloads(payloads(spark, tables_dir)), PREFIX)


def rejection_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each invalid payload, every failing position and field."""
    return ops.rejection_details(ops.check_payloads(payloads(spark, tables_dir)))


def ingest_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and status: payload rows and readings landed."""
    return ops.ingest_status_by_day(ops.check_payloads(payloads(spark, tables_dir)))


def to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object element's time as a UTC instant."""
    return ops.to_utc(payloads(spark, tables_dir))


def coerce_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object element's value as a double, and whether it is acceptable."""
    return ops.coerce_value(payloads(spark, tables_dir))


def ingest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all payloads into a new lake and read back the landed readings."""
    root = work_dir(spark, "lake")
    ingest.ingest_batches(spark, payloads(spark, tables_dir), root, PREFIX)
    return lake.scan_raw(spark, root, *ALL_DAYS, prefix=PREFIX)


def recover_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good readings of rejected payloads, landed in a new lake and read back."""
    root = work_dir(spark, "lake")
    recovery.recover_rejected(spark, payloads(spark, tables_dir), root, PREFIX)
    return lake.scan_raw(spark, root, *ALL_DAYS, prefix=PREFIX)


# -- the raw lake -----------------------------------------------------------

def write_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the readings to a new lake and read back everything it holds."""
    root = work_dir(spark, "lake")
    lake.write_raw(readings(spark, tables_dir), root, PREFIX)
    return lake.scan_raw(spark, root, *ALL_DAYS, prefix=PREFIX)


def require_partition_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of arrival days 2024-05-10 to 2024-05-16."""
    return lake.require_partition_filter(readings(spark, tables_dir), BOUND_FIRST, BOUND_LAST)


def filter_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of arrival day 2024-05-15, whatever their own time."""
    return ops.filter_day(readings(spark, tables_dir), PROCESS_DAY)


def filter_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings that survive the cleaning rule (value >= 0)."""
    return ops.filter_non_negative(readings(spark, tables_dir))


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time as the ISO text the lake stores."""
    r = readings(spark, tables_dir)
    return r.select("device_id", "ts", "dt", fn.iso_timestamp(F.col("ts")).alias("ts_text"))


def json_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as the JSON line the lake stores."""
    r = readings(spark, tables_dir)
    return r.select("dt", fn.json_line(F.col("device_id"), F.col("ts"), F.col("value")).alias("line"))


def late_readings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: readings from earlier, the same or later days, or without a time."""
    return ops.late_readings_by_day(readings(spark, tables_dir))


# -- devices over time -------------------------------------------------------

def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's most recent measurement."""
    return ops.latest_readings(readings(spark, tables_dir))


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement once, stored by the day it was measured and read back."""
    path = work_dir(spark, "history")
    history.write_history(ops.reading_history(readings(spark, tables_dir)), path)
    return history.read_history(spark, path)


def device_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of more than a day in which a device measured nothing, up to 2024-07-01."""
    return ops.device_outages(readings(spark, tables_dir), RUN_TIME)


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's days set against the seven before them."""
    return ops.unusual_days(readings(spark, tables_dir))


def time_weighted_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's mean per measured day, weighted by how long each value held."""
    return ops.time_weighted_means(readings(spark, tables_dir))


# -- rollup and merge -------------------------------------------------------

def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and device: count, exact two-place mean, min and max."""
    return ops.daily_rollup(readings(spark, tables_dir), RUN_TIME)


def day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's figures for arrival day 2024-05-15."""
    return ops.day_summary(readings(spark, tables_dir), PROCESS_DAY)


def avg_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and device: the exact mean rounded half up."""
    return ops.avg_value(readings(spark, tables_dir))


def _day_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_rollup(ops.filter_day(readings(spark, tables_dir), PROCESS_DAY), RUN_TIME)


def merge_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's rolled-up rows labelled update or insert against the summary."""
    return ops.merge_match(target(spark, tables_dir), _day_source(spark, tables_dir))


def merge_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows the day's merge overwrites, with the new figures."""
    return ops.merge_update(target(spark, tables_dir), _day_source(spark, tables_dir))


def merge_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's rolled-up rows the summary does not hold yet."""
    return ops.merge_insert(target(spark, tables_dir), _day_source(spark, tables_dir))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after upserting the rollup of every day (only those days rewritten)."""
    path = _staged_target(spark, tables_dir)
    aside = work_dir(spark, "rollup")
    ops.daily_rollup(readings(spark, tables_dir), RUN_TIME).write.parquet(aside)
    source = spark.read.parquet(aside)
    days = sorted(r["dt"] for r in source.select("dt").distinct().collect())
    daily.upsert_days(spark, source, path, days)
    delete_folder(spark, aside)
    return summary.read_summary(spark, path)


def repair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole summary table after its repair by all readings."""
    path = _staged_target(spark, tables_dir)
    repair.repair_summary(spark, readings(spark, tables_dir), path, RUN_TIME)
    return summary.read_summary(spark, path)


def resent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted batches whose body was first accepted under another batch id."""
    return ops.resent_batches(ops.check_payloads(payloads(spark, tables_dir)))


def device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: first and last arrival day, active days, readings and clean readings."""
    return ops.device_activity(readings(spark, tables_dir))


def summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary keys that are duplicated, missing, orphaned or stale against the lake."""
    return ops.summary_drift(target(spark, tables_dir), readings(spark, tables_dir))


def enforce_summary_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rows with the seven columns in order and type."""
    return schemas.enforce_summary_schema(target(spark, tables_dir))


def write_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rows stored as a new partitioned summary table and read back."""
    return summary.read_summary(spark, _staged_target(spark, tables_dir))


# -- the daily job ------------------------------------------------------------

def run_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole summary table after the daily run of 2024-05-15."""
    path = _staged_target(spark, tables_dir)
    daily.run_daily(spark, readings(spark, tables_dir), path, PROCESS_DAY, RUN_TIME,
                    REPORT_ENV, REPORT_JOB_ID)
    return summary.read_summary(spark, path)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the daily run of 2024-05-15, counted against the table before it."""
    return daily.run_report(target(spark, tables_dir), readings(spark, tables_dir), PROCESS_DAY,
                            REPORT_ENV, REPORT_JOB_ID, RUN_TIME)


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole summary table after reprocessing 2024-05-01 to 2024-05-31."""
    path = _staged_target(spark, tables_dir)
    daily.backfill_range(spark, readings(spark, tables_dir), path, BACKFILL_FIRST, BACKFILL_LAST,
                         RUN_TIME)
    return summary.read_summary(spark, path)


def process_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each launch request's resolved process date, and whether it resolved."""
    runs = _table(spark, tables_dir, "etl_runs")
    day = fn.resolve_process_date(F.col("process_date"), F.col("requested_at"))
    return runs.select("run_id", day.alias("process_date"), day.isNotNull().alias("valid"))


def scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per launch request, replayed in order."""
    path = _staged_target(spark, tables_dir)
    runs = _table(spark, tables_dir, "etl_runs")
    return schedule.scheduled_runs(spark, runs, readings(spark, tables_dir), path)


def payloads_to_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary built from scratch: ingest every payload, then roll up every day."""
    root = work_dir(spark, "lake")
    path = work_dir(spark, "device_metrics_agg")
    return end_to_end.payloads_to_summary(spark, payloads(spark, tables_dir), root, path, RUN_TIME)

