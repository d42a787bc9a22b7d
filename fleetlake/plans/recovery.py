"""Land the good readings that a bad neighbour had rejected with their whole batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import arrival_date
from fleetlake.operators.validate import EMPTY, INVALID, check_payloads
from fleetlake.schemas import READINGS
from fleetlake.session import use_utc, work_dir
from fleetlake.sources.files import delete_folder, exists
from fleetlake.sources.lake import scan_raw, write_raw

READING = ["device_id", "ts", "value"]


def lost_readings(payloads: DataFrame) -> DataFrame:
    """The good readings of invalid payloads that no accepted payload holds: device_id, ts, value, dt.

    Each is listed once, under the first day that a rejected batch brought it.  Readings are the same when device,
    time and value are, where null equals null and -0.0 equals 0.0.
    """
    checked = check_payloads(payloads).where(F.col("status") != EMPTY)
    elements = checked.select(
        (F.col("status") == INVALID).alias("rejected"),
        arrival_date(F.col("received_at")).alias("day"),
        F.explode("readings").alias("r"),
    ).where("r.ok")
    # One aggregation instead of an anti-join: grouping takes equal nulls together.
    found = elements.groupBy("r.device_id", "r.ts", (F.col("r.value") + F.lit(0.0)).alias("value")).agg(
        F.bool_and("rejected").alias("lost"), F.min("day").alias("dt")
    )
    return found.where("lost").select(*READING, "dt")


def recover_rejected(spark: SparkSession, payloads: DataFrame, lake_root: str, prefix: str = "raw") -> DataFrame:
    """Append the lost readings to the lake under their day; returns those landed by this run.

    Readings that their day already holds are left out, so a second run, or one after an interrupted first, lands
    only what is missing.  Files already in the lake are not touched.
    """
    use_utc(spark)
    lost = lost_readings(payloads)
    # Stored aside, because what is missing must not be reckoned anew once the lake has changed.
    aside = work_dir(spark, "lost-readings")
    lost.write.parquet(aside)
    lost = spark.read.parquet(aside)
    first, last = lost.agg(F.min("dt"), F.max("dt")).first()
    if first is None:
        delete_folder(spark, aside)
        return spark.createDataFrame([], READINGS)
    missing = lost
    if exists(spark, lake_root):
        stored = scan_raw(spark, lake_root, first, last, prefix).withColumn("stored", F.lit(True))
        both = lost.withColumn("stored", F.lit(False)).unionByName(stored)
        once = both.groupBy("device_id", "ts", (F.col("value") + F.lit(0.0)).alias("value"), "dt")
        missing = once.agg(F.bool_or("stored").alias("stored")).where(~F.col("stored")).select(*READING, "dt")
    landed = work_dir(spark, "recovered")
    missing.write.parquet(landed)
    delete_folder(spark, aside)
    missing = spark.read.schema(READINGS).parquet(landed)
    write_raw(missing, lake_root, prefix)
    return missing
