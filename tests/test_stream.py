"""The streaming ingest equals the batch ingest across a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from fractions import Fraction

from fleetlake.plans.ingest import ingest_batches
from fleetlake.schemas import PAYLOADS
from fleetlake.sources.lake import infer_raw, scan_raw
from fleetlake.streaming import hourly_metrics_stream, ingest_stream, read_hourly, read_receipts
from tests.test_ingest import GOLDEN

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 31)


def _rows():
    rows = []
    for line in GOLDEN.splitlines():
        batch_id, received_at, body = line.split(" ", 2)
        at = dt.datetime.fromisoformat(received_at.replace("Z", "+00:00"))
        rows.append((batch_id, at, body))
    return rows


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def _consume(spark, scratch, files_per_batch=1):
    stream = spark.readStream.schema(PAYLOADS).option("maxFilesPerTrigger", files_per_batch)
    ingest_stream(
        stream.parquet(os.path.join(scratch, "source")),
        os.path.join(scratch, "stream"),
        os.path.join(scratch, "checkpoint"),
        trigger={"availableNow": True},
    ).awaitTermination()


def _add(spark, scratch, rows, files=1):
    spark.createDataFrame(rows, PAYLOADS).repartition(files).write.mode("append").parquet(os.path.join(scratch, "source"))


def test_stream_restart_equals_batch(spark, scratch):
    rows = _rows()
    rows = rows + [rows[0]]  # a payload row delivered twice lands twice
    lake_root = os.path.join(scratch, "stream")
    _add(spark, scratch, rows[:3])
    _consume(spark, scratch)
    after_first = scan_raw(spark, lake_root, FIRST, LAST).count()
    _add(spark, scratch, rows[3:], files=2)
    _consume(spark, scratch)
    _consume(spark, scratch)  # a restart with nothing new adds nothing

    batch_root = os.path.join(scratch, "batch")
    batch_receipts = ingest_batches(spark, spark.createDataFrame(rows, PAYLOADS), batch_root)
    streamed = scan_raw(spark, lake_root, FIRST, LAST)
    assert 0 < after_first < streamed.count()
    assert _bag(streamed) == _bag(scan_raw(spark, batch_root, FIRST, LAST))
    by_text = lambda df: sorted(map(str, df.collect()))
    assert by_text(read_receipts(spark, lake_root)) == by_text(batch_receipts)
    both = scan_raw(spark, [batch_root, lake_root], FIRST, LAST)
    assert both.count() == 2 * streamed.count()


def test_a_micro_batch_that_stops_half_way_is_neither_seen_nor_lost(spark, scratch):
    """Undo the sink's last commit, as if the stream had died after writing its files."""
    rows = _rows()
    lake_root = os.path.join(scratch, "stream")
    _add(spark, scratch, rows[:3])
    _consume(spark, scratch)
    before = _bag(scan_raw(spark, lake_root, FIRST, LAST)), read_receipts(spark, lake_root).count()
    _add(spark, scratch, rows[3:])
    _consume(spark, scratch)
    after = _bag(scan_raw(spark, lake_root, FIRST, LAST)), read_receipts(spark, lake_root).count()
    for log in (os.path.join(lake_root, "raw", "_spark_metadata"), os.path.join(scratch, "checkpoint", "commits")):
        last = max((name for name in os.listdir(log) if name.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(os.path.join(log, name))
    # Neither the readings nor the receipts of the lost micro-batch count.
    assert (_bag(scan_raw(spark, lake_root, FIRST, LAST)), read_receipts(spark, lake_root).count()) == before
    _consume(spark, scratch)
    assert (_bag(scan_raw(spark, lake_root, FIRST, LAST)), read_receipts(spark, lake_root).count()) == after
    assert _bag(infer_raw(spark, lake_root, FIRST, LAST)) == after[0]


def test_hourly_figures_do_not_depend_on_arrival(spark, scratch):
    draw = random.Random(4)
    rows, readings = [], []
    for i in range(60):  # made-up batches, many of them late
        metrics = []
        for _ in range(draw.randint(1, 6)):
            at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=draw.randint(0, 400))
            value = draw.choice([0.005, 1.005, 0.1, -3, 2e16, 7])
            metrics.append({"device_id": draw.choice("ab"), "ts": at.isoformat(), "value": value})
            readings.append((metrics[-1]["device_id"], at.replace(minute=0), value))
        rows.append((f"b{i}", dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), json.dumps({"metrics": metrics})))
    expected = {}
    for device, hour, value in readings:
        if value >= 0:
            expected.setdefault((device, hour.replace(tzinfo=None)), []).append(value)
    want = {}
    for key, values in expected.items():
        mean = sum(map(lambda v: Fraction(repr(v)), values)) / len(values)
        want[key] = (len(values), int(mean * 100 + Fraction(1, 2)) / 100, min(values), max(values))

    for order in (rows, rows[::-1]):
        folder = tempfile.mkdtemp(dir=scratch)
        source, path = os.path.join(folder, "source"), os.path.join(folder, "hours")
        for wave in (order[:25], order[25:]):
            spark.createDataFrame(wave, PAYLOADS).repartition(2).write.mode("append").parquet(source)
            stream = spark.readStream.schema(PAYLOADS).option("maxFilesPerTrigger", 1).parquet(source)
            hourly_metrics_stream(stream, path, os.path.join(folder, "ckpt"), {"availableNow": True}).awaitTermination()
        found = {(r[0], r[1].replace(tzinfo=None)): tuple(r)[2:] for r in read_hourly(spark, path).collect()}
        assert found == want


def test_a_late_reading_revises_its_hour_without_stored_state(spark, scratch):
    source, path, checkpoint = (os.path.join(scratch, name) for name in ("source", "hours", "checkpoint"))
    at = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    for batch_id, value in (("b1", 1e300), ("b2", 1.01)):  # made-up readings of one hour
        body = json.dumps({"metrics": [{"device_id": "a", "ts": "2024-01-01T05:30:00Z", "value": value}]})
        spark.createDataFrame([(batch_id, at, body)], PAYLOADS).write.mode("append").parquet(source)
        stream = spark.readStream.schema(PAYLOADS).parquet(source)
        hourly_metrics_stream(stream, path, checkpoint, {"availableNow": True}).awaitTermination()
    assert [tuple(r)[2:] for r in read_hourly(spark, path).collect()] == [(2, 5e299, 1.01, 1e300)]
    assert not os.path.exists(os.path.join(checkpoint, "state"))
