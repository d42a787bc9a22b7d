"""Golden ingest cases: validation rules, rejections, receipts and landing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlake import operators as ops
from fleetlake.functions import iso_timestamp
from fleetlake.plans.ingest import ingest_batches
from fleetlake.schemas import PAYLOADS
from fleetlake.sources.lake import scan_raw

# Made-up batches for the test, one per line: batch_id, received_at, body.
GOLDEN = """\
b1 2024-01-02T10:00:00Z {"metrics":[{"device_id":"dev-001","ts":"2024-01-02T09:59:00Z","value":10.0,"location":"Springfield","status":"error"},{"device_id":"dev-001","ts":"2024-01-02T17:59:30+08:00","value":20.5},{"device_id":"dev-001","ts":"2024-01-02T09:59:40Z","value":-5.0},{"device_id":"dev-002","ts":"2024-01-02T09:59:50Z","value":0.0},{"device_id":"dev-003","ts":"2024-01-02T09:59:55Z","value":-1.0}]}
b2 2024-01-02T23:59:59Z {"metrics":[{"device_id":"dev-001","ts":"2023-12-31T12:00:00Z","value":10.0},{"device_id":"dev-004","ts":"2024-01-02T23:00:00.12Z","value":1.0},{"device_id":"dev-004","ts":"2024-01-02T23:30:00Z","value":1.01}]}
b3 2024-01-03T00:00:00Z {"metrics":[{"device_id":"dev-001","ts":"2024-01-02T23:59:59Z","value":99.0}]}
b4 2024-01-03T00:00:05Z {"metrics":[{"device_id":"dev-001","ts":"2024-01-02T23:59:59Z","value":99.0}]}
b5 2024-01-02T11:00:00Z {"metrics":[]}
b6 2024-01-02T12:00:00Z {"metrics":[{"device_id":"dev-005","ts":"2024-01-02T11:59:00Z","value":7.0},{"device_id":"dev-005","ts":"2024-01-02T11:59:30Z"}]}
"""


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOADS)


@pytest.fixture
def golden(spark):
    rows = []
    for line in GOLDEN.splitlines():
        batch_id, received_at, body = line.split(" ", 2)
        rows.append((batch_id, _utc(received_at), body))
    return payload_frame(spark, rows)


def test_golden_receipts(golden):
    got = {r.batch_id: (r.status, r["count"], r.key) for r in ops.ingest_receipts(ops.check_payloads(golden)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        "b1": ("ok", 5), "b2": ("ok", 3), "b3": ("ok", 1), "b4": ("ok", 1),
        "b5": ("empty", 0), "b6": ("invalid", 0),
    }
    assert got["b1"][2].startswith("raw/dt=2024-01-02/metrics-20240102T100000Z-")
    assert got["b1"][2].endswith(".jsonl") and len(got["b1"][2].split("-")[-1]) == len("12345678.jsonl")
    assert got["b5"][2] is None and got["b6"][2] is None


def test_golden_rejections(golden):
    checked = ops.check_payloads(golden)
    assert [r.batch_id for r in ops.reject_invalid_batches(checked).collect()] == ["b6"]
    assert [r.batch_id for r in ops.reject_empty_batches(checked).collect()] == ["b5"]
    details = [(r.batch_id, r.position, r.field) for r in ops.rejection_details(checked).collect()]
    assert details == [("b6", 1, "value")]


def test_golden_landing_and_rollup(spark, golden, scratch):
    receipts = ingest_batches(spark, golden, scratch)
    assert receipts.agg(F.sum("count")).first()[0] == 10
    lake = scan_raw(spark, scratch, "2024-01-01", "2024-01-31")
    per_day = {r.dt.isoformat(): r["count"] for r in lake.groupBy("dt").count().collect()}
    assert per_day == {"2024-01-02": 8, "2024-01-03": 2}
    ts_text = {r.t for r in lake.where("device_id = 'dev-004'").select(iso_timestamp(F.col("ts")).alias("t")).collect()}
    assert ts_text == {"2024-01-02T23:00:00.120000+00:00", "2024-01-02T23:30:00+00:00"}
    rolled = {
        (r.device_id, r.dt.isoformat()): (r["count"], r.avg_val, r.min_val, r.max_val)
        for r in ops.daily_rollup(lake, "2024-01-04T00:00:00Z").collect()
    }
    assert rolled == {
        ("dev-001", "2024-01-02"): (3, 13.5, 10.0, 20.5),
        ("dev-002", "2024-01-02"): (1, 0.0, 0.0, 0.0),
        ("dev-004", "2024-01-02"): (2, 1.01, 1.0, 1.01),
        ("dev-001", "2024-01-03"): (2, 99.0, 99.0, 99.0),
    }


def _one_reading(spark, **fields):
    reading = {"device_id": "dev-1", "ts": "2024-01-02T10:00:00Z", "value": 1.5}
    for k, v in fields.items():
        if v is _MISSING:
            reading.pop(k)
        else:
            reading[k] = v
    body = json.dumps({"metrics": [reading]}, allow_nan=True)
    row = ops.validate_readings(payload_frame(spark, [("x", _utc("2024-01-02T11:00:00Z"), body)])).first()
    return row


_MISSING = object()


@pytest.mark.parametrize("ts, want", [
    ("2024-01-02T07:30:00+08:00", "2024-01-01T23:30:00"),
    ("2024-01-02T07:30:00", "2024-01-02T07:30:00"),
    ("2024-01-02 07:30:00Z", "2024-01-02T07:30:00"),
    ("2024-01-02T07:30:00.12Z", "2024-01-02T07:30:00.120000"),
    ("2024-01-02T07:30:00.1234567Z", "2024-01-02T07:30:00.123456"),
    ("2024-01-02T07:30:00.1234569Z", "2024-01-02T07:30:00.123456"),
    ("2024-01-02T07:30:00-05:30", "2024-01-02T13:00:00"),
    ("2024-01-02", "2024-01-02T00:00:00"),
    (1704189600, "2024-01-02T10:00:00"),
    ("1704189600", "2024-01-02T10:00:00"),
    (1704189600000, "2024-01-02T10:00:00"),
    ("1704189600000", "2024-01-02T10:00:00"),
    (1704189600.5, "2024-01-02T10:00:00.500000"),
    (86400, "1970-01-02T00:00:00"),
    ("2024-01-02T07:30:00+19:00", "2024-01-01T12:30:00"),
    ("2024-01-02T07:30:00.5-23:59", "2024-01-03T07:29:00.500000"),
    ("2024-01-02 07:30:00+18:30", "2024-01-01T13:00:00"),
])
def test_accepted_times(spark, ts, want):
    row = _one_reading(spark, ts=ts)
    assert row.ok
    got = row.ts.replace(tzinfo=None).isoformat(timespec="microseconds")
    assert got == dt.datetime.fromisoformat(want).isoformat(timespec="microseconds")


@pytest.mark.parametrize("ts", [
    "2024-02-30T00:00:00Z", "2024-01", "10:00:00", "now", "", None, _MISSING, True,
    "2024-01-02T24:00:00Z", "2024-01-02T07:30:00 Z", " 2024-01-02", "2024-01-02t07:30:00",
    "2024-01-02T07:30:00+24:00", "2024-01-02T07:30:00+05:60", "2024-02-30T07:30:00+19:00",
    {"a": 1}, [1704189600],
])
def test_rejected_times(spark, ts):
    row = _one_reading(spark, ts=ts)
    assert not row.ok and row.ts is None


@pytest.mark.parametrize("value, want", [
    (3, 3.0), ("1.5", 1.5), (True, 1.0), (False, 0.0), (-2.5, -2.5), (0, 0.0), ("-1e3", -1000.0),
    (1e16, 1e16), (".5", 0.5),
])
def test_accepted_values(spark, value, want):
    row = _one_reading(spark, value=value)
    assert row.ok and row.value == want


@pytest.mark.parametrize("value", [float("nan"), float("inf"), float("-inf")])
def test_non_finite_values_are_accepted_as_null(spark, value):
    row = _one_reading(spark, value=value)
    assert row.ok and row.value is None


@pytest.mark.parametrize("value", ["abc", [1], None, _MISSING, "", "1,5", " 1.5", "NaN", {"v": 1}])
def test_rejected_values(spark, value):
    row = _one_reading(spark, value=value)
    assert not row.ok and row.value is None


@pytest.mark.parametrize("device_id", ["", " Dev-1 ", "dév​-1", "x" * 500])
def test_accepted_device_ids(spark, device_id):
    row = _one_reading(spark, device_id=device_id)
    assert row.ok and row.device_id == device_id


@pytest.mark.parametrize("device_id", [7, {"a": 1}, None, _MISSING, True, ["d"]])
def test_rejected_device_ids(spark, device_id):
    row = _one_reading(spark, device_id=device_id)
    assert not row.ok and row.device_id is None


@pytest.mark.parametrize("body", [
    "{}", '{"metrics":null}', '{"metrics":[null]}', '{"metrics":[1]}', "not json", "",
    '{"metrics":{}}', '{"metrics":"[]"}', '[{"metrics":[]}]', '{"metrics":[{"device_id":"d"',
    "{'metrics':[]}",
])
def test_invalid_bodies(spark, body):
    checked = ops.check_payloads(payload_frame(spark, [("x", _utc("2024-01-02T11:00:00Z"), body)]))
    assert checked.select("status").first()[0] == "invalid"


def test_empty_body_with_other_keys_and_spacing(spark):
    body = '  {"client": "fw-1", "metrics" : [ ] }\n'
    checked = ops.check_payloads(payload_frame(spark, [("x", _utc("2024-01-02T11:00:00Z"), body)]))
    assert checked.select("status").first()[0] == "empty"


def test_rejection_details_list_every_failure(spark):
    body = json.dumps({"metrics": [
        {"device_id": "a", "ts": "2024-01-02", "value": 1},
        7,
        {"device_id": 5, "value": "x"},
    ]})
    rows = ops.rejection_details(payload_frame(spark, [("x", _utc("2024-01-02T11:00:00Z"), body)]).transform(ops.check_payloads))
    got = sorted((r.position, r.field) for r in rows.collect())
    assert got == [(1, "element"), (2, "device_id"), (2, "ts"), (2, "value")]


def test_repeated_payload_rows_repeat(spark):
    body = '{"metrics":[{"device_id":"a","ts":"2024-01-02","value":1}]}'
    row = ("x", _utc("2024-01-02T11:00:00Z"), body)
    flat = ops.flatten_batches(ops.check_payloads(payload_frame(spark, [row, row])))
    assert flat.count() == 2


def test_ingest_plan_has_no_shuffle_and_no_python(golden):
    plan = ops.flatten_batches(ops.check_payloads(golden))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("body", [
    '{"metrics":[]} trailing', '{"metrics":[]} {"metrics":[]}', '{"metrics":[]},{"metrics":[]}',
    '"text"', "null", "[]", '{"metrics":[]}]', '{"metrics":[]}] {"x":1}', '{"metrics":[]},',
    " ", '{"metrics":[]}}',
])
def test_bodies_must_be_one_object(spark, body):
    checked = ops.check_payloads(payload_frame(spark, [("x", _utc("2024-01-02T11:00:00Z"), body)]))
    assert checked.select("status").first()[0] == "invalid"


def test_receipt_key_is_day_second_and_hash(spark):
    import hashlib

    body = '{"metrics":[{"device_id":"a","ts":"2024-01-02","value":1}]}'
    rows = [("bätch-1", _utc("2024-01-02T23:59:59.999999Z"), body)]
    key = ops.ingest_receipts(ops.check_payloads(payload_frame(spark, rows)), "raw-x").first().key
    digest = hashlib.sha256("bätch-1".encode("utf-8")).hexdigest()[:8]
    assert key == f"raw-x/dt=2024-01-02/metrics-20240102T235959Z-{digest}.jsonl"
