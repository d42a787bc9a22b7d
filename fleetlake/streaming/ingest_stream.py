"""Streaming ingest: land payloads as they arrive, exactly once across restarts.

Each payload is handled alone by the batch ingest rules; no state links
payloads and no watermark applies, because a reading's partition is the day
its batch arrived, so late readings are never dropped.

A micro-batch parses each body once and writes readings and receipts through one
file sink, as two outputs under the same root.  The sink's log makes all files of a
micro-batch visible at once, so no payload is acknowledged before its readings
have landed, and a stop at any moment loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.json_lines import json_line
from fleetlake.functions.timestamps import arrival_date
from fleetlake.operators.validate import OK, check_payloads, receipt_key
from fleetlake.session import use_utc
from fleetlake.sources.files import exists
from fleetlake.sources.lake import LINES, RECEIPTS

RECEIPT = "batch_id STRING, status STRING, key STRING, count BIGINT"


def _landed_lines(payloads: DataFrame, prefix: str) -> DataFrame:
    """The text lines that payloads leave behind: one receipt each, and the readings of accepted ones."""
    checked = check_payloads(payloads)
    receipt = F.struct("batch_id", "status", receipt_key(prefix).alias("key"), "count")
    accepted = F.when(F.col("status") == OK, F.col("readings")).otherwise(F.array())
    # The null element after the readings stands for the receipt.
    elements = checked.select("received_at", F.to_json(receipt).alias("receipt"), F.explode(F.array_append(accepted, F.lit(None))).alias("r"))
    is_receipt = F.col("r").isNull()
    return elements.select(
        F.when(is_receipt, F.lit(RECEIPTS)).otherwise(F.lit(LINES)).alias("output"),
        arrival_date(F.col("received_at")).alias("dt"),
        F.when(is_receipt, F.col("receipt")).otherwise(json_line(F.col("r.device_id"), F.col("r.ts"), F.col("r.value"))).alias("value"),
    )


def ingest_stream(
    payload_stream: DataFrame,
    lake_root: str,
    checkpoint: str,
    prefix: str = "raw",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a stream of payload rows under ``<lake_root>/<prefix>``, partitioned by day.

    ``payload_stream`` is a streaming DataFrame with batch_id, received_at and
    body.  ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}``); by default micro-batches run back to back.
    The stream must own the folder.  ``scan_raw`` reads its readings, ``read_receipts`` its receipts.
    """
    use_utc(payload_stream.sparkSession)
    writer = (
        _landed_lines(payload_stream, prefix)
        .writeStream.format("text")
        .partitionBy("output", "dt")
        .option("path", f"{lake_root.rstrip('/')}/{prefix}")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_receipts(spark: SparkSession, lake_root: str, prefix: str = "raw") -> DataFrame:
    """The receipts of all payloads that a stream has landed: batch_id, status, key, count."""
    path = f"{lake_root.rstrip('/')}/{prefix}"
    if not exists(spark, path):
        return spark.createDataFrame([], RECEIPT)
    lines = spark.read.text(path)
    if "output" not in lines.columns:  # no micro-batch has ended yet
        return spark.createDataFrame([], RECEIPT)
    receipts = lines.where(F.col("output") == RECEIPTS)
    return receipts.select(F.from_json("value", RECEIPT).alias("receipt")).select("receipt.*")
