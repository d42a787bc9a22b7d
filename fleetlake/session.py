"""Session settings and shared working folders.

Every day and instant in fleetlake is a UTC one, so the jobs pin the session
time zone to UTC before they build any plan.  Jobs that need scratch space
(checkpoints, staged tables) take it under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates of instants are UTC dates)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session.  Only a local session without one gets a
    fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="fleetlake-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def instant(value: datetime | str | None) -> Column:
    """A timestamp literal for a run time; ``None`` means the query's start time.

    Naive datetimes and strings without an offset are read as UTC.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc).isoformat()).cast("timestamp")


def as_date(value: date | str) -> date:
    """A ``date`` from a date or a strict ``YYYY-MM-DD`` string."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"not a YYYY-MM-DD day: {value!r}")
