"""From stored request bodies to daily device summaries in one job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.rollup import daily_rollup
from fleetlake.plans.daily import run_time_now, upsert_days
from fleetlake.plans.ingest import ingest_batches
from fleetlake.session import use_utc
from fleetlake.sources.lake import scan_raw
from fleetlake.sources.summary import read_summary


def payloads_to_summary(
    spark: SparkSession,
    payloads: DataFrame,
    lake_root: str,
    target_path: str,
    run_time: datetime | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Ingest all payloads, then run the daily job for every arrival day landed.

    Returns the summary table read back.  Days come from the receipts, so only
    those on which accepted readings have just landed are processed.
    """
    use_utc(spark)
    run_time = run_time or run_time_now()
    receipts = ingest_batches(spark, payloads, lake_root, prefix)
    landed = F.regexp_extract("key", "dt=([0-9-]{10})/", 1).cast("date").alias("dt")
    days = sorted(r["dt"] for r in receipts.where("status = 'ok'").select(landed).distinct().collect())
    if days:
        raw = scan_raw(spark, lake_root, days[0], days[-1], prefix)
        upsert_days(spark, daily_rollup(raw, run_time), target_path, days)
    return read_summary(spark, target_path)
