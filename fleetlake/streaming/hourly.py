"""Hourly device figures kept current by a stream.

Readings count in the hour they were measured, whenever they arrive, so any past hour can
still change and no watermark may drop one.  Every micro-batch adds a part to each hour that
it touches, with the count, exact sum and extremes of its readings.  An hour's figures are those of all
its parts together, so a late part revises an hour already written.  Nothing is held
between micro-batches, however many devices and hours there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.values import is_non_negative
from fleetlake.operators.validate import check_payloads, flatten_batches
from fleetlake.session import use_utc
from fleetlake.sources.files import exists

HOURLY = "device_id STRING, hour TIMESTAMP, count BIGINT, avg_val DOUBLE, min_val DOUBLE, max_val DOUBLE"
# The sum is kept as decimal text: no number of readings or order of arrival changes it.  Hours are in microseconds.
PARTS = "device_id STRING, hour BIGINT, count BIGINT, total STRING, min_val DOUBLE, max_val DOUBLE"
# Hours that a task holds before it writes their parts.
HELD_HOURS = 100_000
# Digits enough for the sum of any doubles, from the largest to the smallest.
EXACT = Context(prec=1200, rounding=ROUND_DOWN)


def rounded_mean(total: Decimal, count: int) -> float:
    """The mean rounded half up to two places."""
    return float(EXACT.divide(total, Decimal(count)).quantize(Decimal("0.01"), ROUND_HALF_UP, EXACT))


def _part(hours: dict[tuple, list]) -> pa.RecordBatch:
    rows = [(*key, count, str(total), least, most) for key, (count, total, least, most) in hours.items()]
    kinds = {"device_id": pa.string(), "hour": pa.int64(), "count": pa.int64(), "total": pa.string(), "min_val": pa.float64(), "max_val": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each device's hours among these readings: count, exact sum of the values' shortest decimal forms, extremes."""
    hours: dict[tuple, list] = {}
    for batch in batches:
        for device, hour, value in zip(*(column.to_pylist() for column in batch.columns)):
            part = hours.get((device, hour))
            if part is None:
                hours[device, hour] = [1, Decimal(repr(value)), value, value]
            else:
                part[0] += 1
                part[1] = EXACT.add(part[1], Decimal(repr(value)))
                part[2], part[3] = min(part[2], value), max(part[3], value)
        if len(hours) >= HELD_HOURS:
            yield _part(hours)
            hours = {}
    if hours:
        yield _part(hours)


def _mean(totals: pd.Series, counts: pd.Series) -> pd.Series:
    """The rounded mean of hours, given the sums of their parts."""
    return pd.Series([rounded_mean(reduce(EXACT.add, map(Decimal, some)), n) for some, n in zip(totals, counts)], dtype=float)


def hourly_metrics_stream(
    payload_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start keeping each device's hourly figures under ``path``; ``read_hourly`` reads them.

    ``payload_stream`` is a streaming DataFrame with batch_id, received_at and body.  Readings of accepted
    payloads with a value of zero or more count, those of repeated payloads each time.  The file sink's log makes
    the parts of a micro-batch visible at once, so a stop and restart loses and repeats nothing.
    """
    use_utc(payload_stream.sparkSession)
    readings = flatten_batches(check_payloads(payload_stream)).where(is_non_negative(F.col("value")))
    hour = F.unix_micros(F.date_trunc("hour", "ts")).alias("hour")
    parts = readings.select("device_id", hour, (F.col("value") + 0.0).alias("value")).mapInArrow(_add_up, PARTS)
    writer = parts.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """The current figures of every device and hour; none where no stream has written yet."""
    use_utc(spark)
    if not exists(spark, path):
        return spark.createDataFrame([], HOURLY)
    sums = [F.sum("count").alias("count"), F.collect_list("total").alias("totals"), F.min("min_val").alias("min_val"), F.max("max_val").alias("max_val")]
    hours = spark.read.schema(PARTS).parquet(path).groupBy("device_id", "hour").agg(*sums)
    mean = F.pandas_udf(_mean, "double")
    return hours.select(
        "device_id", F.timestamp_micros("hour").alias("hour"), "count", mean("totals", "count").alias("avg_val"), "min_val", "max_val"
    )
