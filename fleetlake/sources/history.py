"""The history of measurements: Parquet partitioned by the day they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = ["device_id", "ts", "value", "day", "first_dt", "copies"]


def write_history(measurements: DataFrame, path: str) -> None:
    """Store measurements, replacing the days present in them; each file covers a range of devices."""
    (
        measurements.repartitionByRange("day", "device_id")
        .sortWithinPartitions("day", "device_id", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("day", F.col("day").cast("date")).select(*HISTORY)
