"""The daily rollup: clean a day's readings and summarise them per device.

Grouping is by ``(dt, device_id)`` with algebraic aggregates only (count,
exact decimal sum, min, max), so Spark combines partial aggregates on the map
side and a hot device that sends a large share of all readings still shuffles
just one partial row per map task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.values import (
    is_non_negative,
    max_value,
    mean_half_up_2dp,
    min_value,
    reading_count,
)
from fleetlake.schemas import SUMMARY_NAMES
from fleetlake.session import as_date, instant


def filter_day(raw: DataFrame, day: date | str) -> DataFrame:
    """Keep one arrival day.  On a partitioned scan this prunes to its folder."""
    return raw.where(F.col("dt") == F.lit(as_date(day)))


def filter_days(raw: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """Keep the arrival days ``first`` to ``last``, both inclusive."""
    return raw.where(F.col("dt").between(F.lit(as_date(first)), F.lit(as_date(last))))


def filter_non_negative(raw: DataFrame) -> DataFrame:
    """The cleaning rule: keep values >= 0; negatives, null and NaN go."""
    return raw.where(is_non_negative(F.col("value")))


def device_figures(raw: DataFrame) -> DataFrame:
    """Per (dt, device_id): count, two-place exact mean, min and max of clean values."""
    v = F.col("value")
    return (
        filter_non_negative(raw)
        .groupBy("dt", "device_id")
        .agg(
            reading_count().alias("count"),
            mean_half_up_2dp(v).alias("avg_val"),
            min_value(v).alias("min_val"),
            max_value(v).alias("max_val"),
        )
    )


def stamp_processed_at(df: DataFrame, run_time: datetime | str | None = None) -> DataFrame:
    """Stamp every row with the run's time (the query's start time by default)."""
    return df.withColumn("processed_at", instant(run_time))


def daily_rollup(raw: DataFrame, run_time: datetime | str | None = None) -> DataFrame:
    """Summary rows for every arrival day present, stamped with the run time.

    A device whose readings that day are all negative or null gets no row.
    The reading's own ``ts`` plays no part.
    """
    return stamp_processed_at(device_figures(raw), run_time).select(*SUMMARY_NAMES)


def day_summary(raw: DataFrame, day: date | str) -> DataFrame:
    """One arrival day's per-device figures, without a processing stamp."""
    return device_figures(filter_day(raw, day)).select(*SUMMARY_NAMES[:-1])


def avg_value(raw: DataFrame) -> DataFrame:
    """Per (dt, device_id): the exact mean of clean values, rounded half up."""
    return filter_non_negative(raw).groupBy("dt", "device_id").agg(
        mean_half_up_2dp(F.col("value")).alias("avg_val")
    )
