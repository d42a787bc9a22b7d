"""The raw lake and stored payloads: round trips, bounds, pruning and failures."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import json_line
from fleetlake.schemas import READINGS
from fleetlake.sources.lake import infer_raw, require_partition_filter, scan_raw, write_raw
from fleetlake.sources.payloads import read_payloads

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)


def _readings(spark):
    rows = [
        ("dev-1", dt.datetime(2024, 5, 1, 10, 0, 0, 123456, tzinfo=UTC), 1.5, D1),
        ("dev-1", dt.datetime(2024, 5, 1, 10, 0, 0, 123456, tzinfo=UTC), 1.5, D1),
        ("dév-\u200b2", dt.datetime(2024, 4, 28, 0, 0, tzinfo=UTC), -3.0, D2),
        ("\"quoted\"\n", None, None, D2),
        ("big", dt.datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC), 1e16, D3),
        ("nan", dt.datetime(2024, 5, 3, tzinfo=UTC), float("nan"), D3),
    ]
    return spark.createDataFrame(rows, READINGS)


def _bag(df):
    return sorted((r.device_id, r.ts, None if r.value is None or r.value != r.value else r.value, r.dt)
                  for r in df.collect())


def test_write_then_scan_round_trip(spark, scratch):
    write_raw(_readings(spark), scratch)
    back = scan_raw(spark, scratch, D1, D3)
    want = _bag(_readings(spark))
    assert _bag(back) == want
    folders = sorted(n for n in os.listdir(os.path.join(scratch, "raw")) if not n.startswith((".", "_")))
    assert folders == ["dt=2024-05-01", "dt=2024-05-02", "dt=2024-05-03"]


def test_write_is_append_only(spark, scratch):
    write_raw(_readings(spark), scratch)
    folder = os.path.join(scratch, "raw", "dt=2024-05-01")
    before = {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder)}
    write_raw(_readings(spark), scratch)
    after = {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder)}
    assert all(after[n] == b for n, b in before.items())
    assert len(after) > len(before)
    assert scan_raw(spark, scratch, D1, D3).count() == 12


def test_lines_are_compact_objects_in_key_order(spark):
    rows = _readings(spark).select(json_line(F.col("device_id"), F.col("ts"), F.col("value")).alias("l")).collect()
    for r in rows:
        obj = json.loads(r.l)
        assert list(obj) == ["device_id", "ts", "value"]
    first = json.loads(rows[0].l)
    assert first == {"device_id": "dev-1", "ts": "2024-05-01T10:00:00.123456+00:00", "value": 1.5}
    assert json.loads(rows[4].l)["ts"] == "1970-01-01T00:00:01+00:00"
    assert json.loads(rows[5].l)["value"] is None


def test_scan_prunes_to_bounds_and_ignores_other_prefixes(spark, scratch):
    write_raw(_readings(spark), scratch)
    write_raw(_readings(spark), scratch, prefix="raw-staging")
    got = scan_raw(spark, scratch, D2, D2)
    assert got.count() == 2
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "dt=2024-05-01" not in plan


def test_scan_requires_both_bounds(spark, scratch):
    with pytest.raises(ValueError):
        scan_raw(spark, scratch, None, D1)
    with pytest.raises(ValueError):
        scan_raw(spark, scratch, D1, None)
    with pytest.raises(ValueError):
        require_partition_filter(_readings(spark), D1, None)


def test_require_partition_filter_keeps_days_in_bounds(spark):
    got = require_partition_filter(_readings(spark), D2, D3)
    assert got.count() == 4


def _write_file(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_placeholder_and_non_finite_values(spark, scratch):
    _write_file(scratch, "raw/dt=1970-01-01/dummy.jsonl", '{"device_id":"dummy","value":0.0}\n')
    _write_file(scratch, "raw/dt=2024-05-01/a.jsonl",
                '{"device_id":"a","ts":"2024-05-01T00:00:00+00:00","value":NaN}\n'
                '{"device_id":"\\u00e9","ts":"2024-05-01T00:00:00.5+00:00","value":Infinity}\n'
                '{"device_id":"b","ts":"2024-05-01T00:00:00+00:00","value":1e+16}\n')
    for scan in (scan_raw, infer_raw):
        rows = sorted(tuple(r) for r in scan(spark, scratch, dt.date(1970, 1, 1), D1).collect())
        assert rows == [
            ("a", dt.datetime(2024, 5, 1), None, D1),
            ("b", dt.datetime(2024, 5, 1), 1e16, D1),
            ("dummy", None, 0.0, dt.date(1970, 1, 1)),
            ("é", dt.datetime(2024, 5, 1, 0, 0, 0, 500000), None, D1),
        ]


def test_infer_reads_whole_numbers_as_double(spark, scratch):
    _write_file(scratch, "raw/dt=2024-05-01/a.jsonl", '{"device_id":"a","ts":"2024-05-01T00:00:00+00:00","value":3}\n')
    os.makedirs(os.path.join(scratch, "raw", "dt=2024-05-02"))
    df = infer_raw(spark, scratch, D1, D3)
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "timestamp", "double", "date"]
    assert [tuple(r) for r in df.collect()] == [("a", dt.datetime(2024, 5, 1), 3.0, D1)]


def test_missing_root_fails_and_empty_range_is_empty(spark, scratch):
    with pytest.raises(FileNotFoundError):
        infer_raw(spark, os.path.join(scratch, "nowhere"), D1, D2)
    os.makedirs(os.path.join(scratch, "raw", "dt=2024-05-02"))
    assert infer_raw(spark, scratch, D1, D3).count() == 0
    assert scan_raw(spark, scratch, D1, D3).count() == 0


def test_corrupt_line_fails_the_scan(spark, scratch):
    # Deliberately broken line, made up for the test.
    _write_file(scratch, "raw/dt=2024-05-01/a.jsonl", '{"device_id":"a","value":1}\n{"device_id": broken\n')
    with pytest.raises(Exception):
        scan_raw(spark, scratch, D1, D1).collect()


def test_read_payloads_keeps_bytes_and_times(spark, scratch):
    bodies = {"b-1": '{"metrics":[]}\n', "b-2": "", "b-3": '{"metrics":[{"device_id":"é"', "b-4": "  {}  "}
    for i, (batch_id, body) in enumerate(bodies.items()):
        path = os.path.join(scratch, f"{batch_id}.json")
        with open(path, "wb") as fh:
            fh.write(body.encode("utf-8"))
        stamp = int(dt.datetime(2024, 5, 1, 0, 0, i, tzinfo=UTC).timestamp())
        os.utime(path, (stamp, stamp))
    got = {r.batch_id: (r.body, r.received_at) for r in read_payloads(spark, scratch).collect()}
    assert {k: v[0] for k, v in got.items()} == bodies
    assert got["b-3"][1] == dt.datetime(2024, 5, 1, 0, 0, 2)


def test_read_payloads_packs_many_files_into_few_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("fleetlake.sources.payloads.MOST_TASKS", 1, raising=False)
    bound = 4 * spark.sparkContext.defaultParallelism
    want = {f"b{i}": "{}" * (i % 5) for i in range(3 * bound)}  # made-up bodies, every fifth empty
    for batch_id, body in want.items():
        with open(os.path.join(scratch, f"{batch_id}.json"), "w") as fh:
            fh.write(body)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # each file would be a task
    try:
        read = read_payloads(spark, scratch)
        assert {r.batch_id: r.body for r in read.collect()} == want
        assert read.where("body != ''").rdd.getNumPartitions() <= bound + spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_to_utc_text(spark):
    from fleetlake.functions import to_utc

    texts = ["2024-01-02T07:30:00+08:00", "1704189600", "1704189600000", "2024-01-02", "nope", None, "-1.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(to_utc(F.col("t")).alias("u")).collect()]
    assert got == [
        dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 2, 10),
        dt.datetime(2024, 1, 2), None, None, dt.datetime(1969, 12, 31, 23, 59, 58, 500000),
    ]
