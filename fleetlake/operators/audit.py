"""Operational reports over payloads and the raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import arrival_date
from fleetlake.functions.values import is_non_negative
from fleetlake.operators.rollup import device_figures
from fleetlake.session import checkpoint_root


def ingest_status_by_day(checked: DataFrame) -> DataFrame:
    """Per UTC arrival day and status: payload rows and readings landed.

    ``checked`` is the output of ``check_payloads``.  Days or statuses without
    payloads give no row.
    """
    return (
        checked.groupBy(arrival_date(F.col("received_at")).alias("dt"), "status")
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("count").cast("bigint").alias("readings"))
    )


def late_readings_by_day(raw: DataFrame) -> DataFrame:
    """Per arrival day: readings whose own UTC day is earlier, the same, later, or unknown.

    Every reading counts under its arrival day; none is dropped, whatever
    its value.  ``earlier + same_day + later + no_time = total``.
    """
    day = F.to_date(F.col("ts"))
    dt = F.col("dt")
    return raw.groupBy("dt").agg(
        F.count_if(day < dt).alias("earlier"),
        F.count_if(day == dt).alias("same_day"),
        F.count_if(day > dt).alias("later"),
        F.count_if(F.col("ts").isNull()).alias("no_time"),
        F.count(F.lit(1)).alias("total"),
    )


def summary_drift(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Summary rows that disagree with a fresh rollup of the lake.

    One row per (dt, device_id) with a problem, and its ``issue``:

    * ``duplicate`` - the key is stored more than once;
    * ``missing`` - the lake has clean readings for it but no row is stored;
    * ``orphan`` - a row is stored but the lake has no clean readings for it;
    * ``stale`` - one row is stored and its count, mean, minimum or maximum
      differ from the fresh figures (``processed_at`` plays no part).

    Columns: dt, device_id, issue, stored_rows, stored_count, fresh_count.
    Both sides are aggregated on the keys, so the join reuses their
    partitioning; nothing is broadcast.
    """
    stored = target.groupBy("dt", "device_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.max("count").alias("stored_count"),
        F.min("avg_val").alias("s_avg"),
        F.min("min_val").alias("s_min"),
        F.min("max_val").alias("s_max"),
    )
    fresh = device_figures(raw).select(
        "dt", "device_id",
        F.col("count").alias("fresh_count"),
        F.col("avg_val").alias("f_avg"),
        F.col("min_val").alias("f_min"),
        F.col("max_val").alias("f_max"),
    )
    both = stored.join(fresh, ["dt", "device_id"], "full_outer")
    differs = ~(
        (F.col("stored_count") == F.col("fresh_count"))
        & F.col("s_avg").eqNullSafe(F.col("f_avg"))
        & F.col("s_min").eqNullSafe(F.col("f_min"))
        & F.col("s_max").eqNullSafe(F.col("f_max"))
    )
    issue = (
        F.when(F.col("stored_rows") > 1, F.lit("duplicate"))
        .when(F.col("stored_rows").isNull(), F.lit("missing"))
        .when(F.col("fresh_count").isNull(), F.lit("orphan"))
        .when(differs, F.lit("stale"))
    )
    return (
        both.select(
            "dt",
            "device_id",
            issue.alias("issue"),
            F.coalesce(F.col("stored_rows"), F.lit(0)).alias("stored_rows"),
            "stored_count",
            "fresh_count",
        )
        .where(F.col("issue").isNotNull())
    )


def device_activity(raw: DataFrame) -> DataFrame:
    """Per device: first and last arrival day, days with readings, readings and clean readings.

    Columns: device_id, first_dt, last_dt, active_days, readings, clean_readings.
    The distinct-day count is planned as a two-level aggregation, grouping by
    (device_id, dt) first, so a device with a large share of all readings is
    combined on the map side like any other.
    """
    return raw.groupBy("device_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("active_days"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_non_negative(F.col("value"))).alias("clean_readings"),
    )


def resent_batches(checked: DataFrame) -> DataFrame:
    """Accepted batches whose body was first accepted under another batch id.

    Resent bodies land again and are counted again by the daily job; this
    lists them with the first batch that carried the same body, the delay in
    seconds and the readings landed again.  ``checked`` is the output of
    ``check_payloads``; only accepted batches count, and exact copies of a
    payload row (same batch id) are one batch.  The first batch of a body is
    the earliest arrival, then the smallest id.

    Bodies are compared through their SHA-256, so the shuffle key stays small;
    the first arrival per body is a partial aggregate, so a body repeated by a
    large share of all payloads is combined on the map side, and the join back
    has one row per body on its other side.

    Columns: batch_id, received_at, first_batch_id, first_received_at,
    delay_seconds, count.
    """
    # Stored once, so that the bodies are parsed once for both sides of the join.
    checkpoint_root(checked.sparkSession)
    batches = (
        checked.where(F.col("status") == "ok")
        .select("batch_id", "received_at", "count", F.sha2(F.col("body"), 256).alias("body_hash"))
        .dropDuplicates(["batch_id"])
        .checkpoint()
    )
    first = batches.groupBy("body_hash").agg(
        F.min(F.struct("received_at", "batch_id")).alias("first")
    )
    joined = batches.join(first, "body_hash")
    first_id, first_at = F.col("first.batch_id"), F.col("first.received_at")
    return joined.where(F.col("batch_id") != first_id).select(
        "batch_id",
        "received_at",
        first_id.alias("first_batch_id"),
        first_at.alias("first_received_at"),
        ((F.unix_micros(F.col("received_at")) - F.unix_micros(first_at)) / F.lit(1e6)).alias(
            "delay_seconds"
        ),
        "count",
    )
