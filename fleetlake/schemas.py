"""Schemas of the tables fleetlake reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stored request bodies: one row per received batch.
PAYLOADS = "batch_id STRING, received_at TIMESTAMP, body STRING"

# The raw lake as a table: one row per stored reading line.
READINGS = "device_id STRING, ts TIMESTAMP, value DOUBLE, dt DATE"

# The daily summary table, in its column order; the first flag says whether
# a null is allowed.
SUMMARY_COLUMNS = [
    ("device_id", "string", False),
    ("dt", "date", False),
    ("count", "bigint", False),
    ("avg_val", "double", True),
    ("min_val", "double", True),
    ("max_val", "double", True),
    ("processed_at", "timestamp", False),
]
SUMMARY = ", ".join(f"{name} {kind.upper()}" for name, kind, _ in SUMMARY_COLUMNS)
SUMMARY_NAMES = [name for name, _, _ in SUMMARY_COLUMNS]

# One row per processed day of the daily job.
REPORT = (
    "process_date DATE, env STRING, job_id STRING, affected_rows BIGINT, "
    "inserted BIGINT, updated BIGINT"
)

KEYS = ["dt", "device_id"]


def enforce_summary_schema(df: DataFrame) -> DataFrame:
    """Fix the summary's seven columns, their order and types.

    Columns may come in any order and in any type that casts.  A null in a
    required column raises an error when the rows are computed, so a write of
    them fails as a whole and leaves nothing behind.
    """
    cols = []
    for name, kind, nullable in SUMMARY_COLUMNS:
        c = F.col(name).cast(kind)
        if not nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"summary column {name} is null"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)
