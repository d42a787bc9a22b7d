"""Replaying a launch log of daily-job requests.

Requests run in order of ``requested_at`` then ``run_id``, each against the
target as earlier runs left it.  Because runs of different days never touch
the same keys, and every run of one day writes the same figures, the replay
needs no loop over requests: the final table is one upsert of every requested
day, stamped with the time of that day's last request, and each request's
counts follow from whether it is the first run of its day.

* first run of a day: inserted = source keys absent from the target,
  updated = target rows matching a source key (each occurrence);
* later runs of that day: nothing is inserted, and every row the first run
  inserted or updated is updated again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.dates import env_label, resolve_process_date
from fleetlake.operators.rollup import device_figures
from fleetlake.plans.daily import lake_or_frame, upsert_days
from fleetlake.schemas import SUMMARY_NAMES
from fleetlake.session import use_utc

RUN_REPORT_COLUMNS = [
    "run_id", "process_date", "env", "status", "affected_rows", "inserted", "updated",
]


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Launch requests with their resolved day (null when it does not resolve)."""
    return runs.select(
        "run_id",
        "requested_at",
        resolve_process_date(F.col("process_date"), F.col("requested_at")).alias("process_date"),
        env_label(F.col("env")).alias("env"),
    )


def scheduled_runs(
    spark: SparkSession,
    runs: DataFrame,
    raw: DataFrame | str,
    target_path: str,
    prefix: str = "raw",
) -> DataFrame:
    """Run the daily job for every request of the launch log; report each run.

    Writes the final summary table (only the days with source rows) and
    returns one row per request: run_id, process_date, env, status (``ok`` or
    ``failed``), affected_rows, inserted and updated.  A request whose date
    does not resolve fails and changes nothing.  ``raw`` is a lake root or a
    readings frame.
    """
    use_utc(spark)
    resolved = resolve_runs(runs)
    ok = resolved.where(F.col("process_date").isNotNull())
    # One row per requested calendar day: a small, bounded list.
    days = sorted(r["process_date"] for r in ok.select("process_date").distinct().collect())
    changed = {}
    if days:
        last_request = ok.groupBy(F.col("process_date").alias("dt")).agg(
            F.max(F.struct("requested_at", "run_id")).getField("requested_at").alias("processed_at")
        )
        source = (
            device_figures(
                lake_or_frame(spark, raw, days[0], days[-1], prefix).where(F.col("dt").isin(days))
            )
            .join(last_request, "dt")
            .select(*SUMMARY_NAMES)
        )
        changed = upsert_days(spark, source, target_path, days)
    per_day = spark.createDataFrame(
        [(d, ins, upd) for d, (ins, upd) in changed.items()],
        "process_date DATE, first_inserted BIGINT, first_updated BIGINT",
    )
    order = Window.partitionBy("process_date").orderBy("requested_at", "run_id")
    failed = F.col("process_date").isNull()
    first = F.row_number().over(order) == 1
    ins = F.coalesce(F.col("first_inserted"), F.lit(0))
    upd = F.coalesce(F.col("first_updated"), F.lit(0))
    report = resolved.join(per_day, "process_date", "left").select(
        "run_id",
        "process_date",
        "env",
        F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(failed, F.lit(0)).when(first, ins).otherwise(0).cast("bigint").alias("inserted"),
        F.when(failed, F.lit(0)).when(first, upd).otherwise(ins + upd).cast("bigint").alias("updated"),
    )
    return report.select(
        *RUN_REPORT_COLUMNS[:4],
        (F.col("inserted") + F.col("updated")).alias("affected_rows"),
        "inserted",
        "updated",
    )
