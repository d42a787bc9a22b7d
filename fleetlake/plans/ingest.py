"""Batch ingest: validate payloads, land accepted readings, acknowledge each payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.validate import OK, check_payloads, flatten_batches, ingest_receipts
from fleetlake.session import use_utc, work_dir
from fleetlake.sources.files import delete_folder
from fleetlake.sources.lake import write_raw


def ingest_batches(
    spark: SparkSession,
    payloads: DataFrame,
    lake_root: str,
    prefix: str = "raw",
    receipts_path: str | None = None,
) -> DataFrame:
    """Validate every payload, append accepted readings to the lake, return receipts.

    A payload lands only when its body is usable, non-empty and every reading
    passes; otherwise nothing of it is written.  Readings land under the UTC
    day their batch arrived, so late and future readings are never dropped.
    Nothing is deduplicated.  The only shuffle gathers the lines of a day into files.

    Receipts (one per payload row) are written to ``receipts_path`` (a new
    folder under the checkpoint root by default) after the lake write
    succeeds, and returned from there.  A storage error fails the call.
    """
    use_utc(spark)
    # Bodies are parsed once.  What both writes need is stored aside by columns, so that the
    # receipts read none of the readings and a lost executor costs no second parse.
    checked = check_payloads(payloads)
    accepted = F.transform(
        F.when(F.col("status") == OK, F.col("readings")), lambda r: F.struct(r["device_id"], r["ts"], r["value"])
    )
    aside = work_dir(spark, "checked")
    checked.select("batch_id", "received_at", "status", "count", accepted.alias("readings")).write.parquet(aside)
    try:
        checked = spark.read.parquet(aside)
        write_raw(flatten_batches(checked), lake_root, prefix)
        receipts_path = receipts_path or work_dir(spark, "receipts")
        ingest_receipts(checked, prefix).write.mode("append").parquet(receipts_path)
    finally:
        delete_folder(spark, aside)
    return spark.read.parquet(receipts_path)
