"""What the readings say about each device over time.

These work on the whole lake.  A device can send a large share of all readings, so each
job reduces the rows of a device to a few a day before it orders them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.values import is_non_negative
from fleetlake.operators.rollup import device_figures
from fleetlake.session import instant

DAY_MICROS = 86_400_000_000
# Devices whose clock was never set report times near the epoch.
CLOCKS_SET_FROM = "2000-01-01T00:00:00+00:00"
# A day is compared with this many of the device's days before it.
RECENT_DAYS = 7
UNUSUAL_SPREADS = 5


def same_zero(value: Column) -> Column:
    """The value with -0.0 turned into 0.0."""
    return value + F.lit(0.0)


def latest_readings(raw: DataFrame) -> DataFrame:
    """Each device's most recent measurement, by the readings' own time.

    Of several at that time the one that arrived on the latest day counts, then the
    greatest value; NaN ranks below all numbers and null below NaN.
    """
    value = same_zero(F.col("value"))
    rank = F.when(value.isNull(), 0).when(F.isnan(value), 1).otherwise(2)
    latest = F.max(F.struct("ts", "dt", rank.alias("rank"), value.alias("value"))).alias("latest")
    found = raw.where(F.col("ts").isNotNull()).groupBy("device_id").agg(latest)
    return found.select("device_id", *[F.col("latest")[name].alias(name) for name in ("ts", "value", "dt")])


def reading_history(raw: DataFrame) -> DataFrame:
    """Each measurement once: when it was made, when it first arrived and how often.

    Measurements are the same when device, time and value are; null equals null, NaN equals NaN and -0.0 equals 0.0.
    Readings without a time are left out.
    """
    keys = ["device_id", "ts", same_zero(F.col("value")).alias("value")]
    once = raw.where(F.col("ts").isNotNull()).groupBy(*keys)
    return once.agg(F.min("dt").alias("first_dt"), F.count("*").alias("copies")).select(
        "device_id", "ts", "value", F.to_date("ts").alias("day"), "first_dt", "copies"
    )


def device_outages(raw: DataFrame, report_time: datetime | str, longest_pause_hours: int = 24) -> DataFrame:
    """Every stretch longer than the pause in which a device measured nothing, up to the report time.

    ``silent_to`` is null while the stretch goes on.  All readings with a time count, whatever their value,
    but for times before 2000, which come from unset clocks.

    Time is cut into slices as long as the pause, inside which no outage fits, so the first and last
    time of each slice are all that has to be put in order.
    """
    pause = longest_pause_hours * (DAY_MICROS // 24)
    micros = F.unix_micros("ts")
    slices = (
        raw.where(F.col("ts") >= instant(CLOCKS_SET_FROM))
        .groupBy("device_id", F.floor(micros / F.lit(pause)).alias("slice"))
        .agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    )
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("slice"))
    until = F.coalesce("next", F.unix_micros(instant(report_time)))
    return (
        slices.select("device_id", F.col("last"), following.alias("next"))
        .where(until - F.col("last") > pause)
        .select(
            "device_id",
            F.timestamp_micros("last").alias("silent_from"),
            F.timestamp_micros("next").alias("silent_to"),
            F.floor((until - F.col("last")) / F.lit(1_000_000)).alias("seconds"),
        )
    )


def unusual_days(raw: DataFrame) -> DataFrame:
    """The days on which a device's mean departs strongly from its seven days before.

    ``typical`` is the median of those days' means and ``spread`` the median of their distances from
    it.  A day is unusual when it is further away than five times the spread, reckoned in exact hundredths.
    Days with fewer than seven earlier ones give no row.
    """
    figures = device_figures(raw).withColumn("mean", F.col("avg_val").try_cast("decimal(34,2)"))
    before = Window.partitionBy("device_id").orderBy("dt").rowsBetween(-RECENT_DAYS, -1)
    recent = figures.withColumn("recent", F.collect_list("mean").over(before)).where(F.size("recent") == RECENT_DAYS)
    middle = lambda values: F.sort_array(values)[RECENT_DAYS // 2]
    typical = recent.withColumn("typical", middle(F.col("recent")))
    away = F.transform("recent", lambda mean: F.abs(mean - F.col("typical")))
    spread = typical.withColumn("spread", middle(away))
    return spread.select(
        "device_id",
        "dt",
        "avg_val",
        F.col("typical").cast("double").alias("typical"),
        F.col("spread").cast("double").alias("spread"),
        (F.abs(F.col("mean") - F.col("typical")) > F.col("spread") * UNUSUAL_SPREADS).alias("unusual"),
    )


def time_weighted_means(raw: DataFrame) -> DataFrame:
    """Each device's mean per measured day, every value weighted by how long it held.

    A value of zero or more holds from its time until the device's next one, for 24 hours at most; of several
    at one time the greatest counts.  A value that holds past midnight counts in both days.

    The next reading is looked for within the device's UTC day first.  Only each day's first and last
    readings are put in order over days, so no device needs one task for all its rows.
    """
    clean = raw.where(F.col("ts").isNotNull() & is_non_negative(F.col("value")))
    points = clean.groupBy("device_id", F.unix_micros("ts").alias("at")).agg(F.max("value").alias("value"))
    points = points.withColumn("day", F.floor(F.col("at") / F.lit(DAY_MICROS)))
    day = Window.partitionBy("device_id", "day").orderBy("at")
    midnight = (F.col("day") + 1) * DAY_MICROS
    held = points.withColumn("next", F.lead("at").over(day))
    within = held.groupBy("device_id", "day").agg(
        F.min("at").alias("first"),
        F.max(F.struct("at", "value")).alias("last"),
        F.sum(F.coalesce("next", midnight) - F.col("at")).alias("micros"),
        F.sum(F.col("value") * (F.coalesce("next", midnight) - F.col("at"))).alias("weighted"),
    )
    # What the last value of a day carries over into the next one.
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("day"))
    until = F.least(F.coalesce(following, F.col("last")["at"] + DAY_MICROS), F.col("last")["at"] + DAY_MICROS)
    carried = within.withColumn("over", F.greatest(until - midnight, F.lit(0)))
    parts = F.array(
        F.struct("day", "micros", "weighted"),
        F.struct(
            (F.col("day") + 1).alias("day"),
            F.col("over").alias("micros"),
            (F.col("over") * F.col("last")["value"]).alias("weighted"),
        ),
    )
    days = carried.select("device_id", F.inline(parts)).where(F.col("micros") > 0)
    total = days.groupBy("device_id", "day").agg(F.sum("micros").alias("micros"), F.sum("weighted").alias("weighted"))
    return total.select(
        "device_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (F.col("weighted") / F.col("micros")).alias("mean_val"),
        (F.col("micros") / F.lit(1_000_000)).alias("seconds"),
    )
