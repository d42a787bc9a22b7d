"""Spark validation equals a plain-Python reading of the ingest rules on whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from fleetlake import operators as ops
from fleetlake.plans import tables

ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?"
)
NUMBER = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")
EPOCH = dt.datetime(1970, 1, 1)


def epoch(x: Decimal):
    micros = int(x * 1000) if abs(x) > Decimal("2e10") else int(x * 1000000)
    try:
        return EPOCH + dt.timedelta(microseconds=micros)
    except OverflowError:
        return None


def ts_of(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        return epoch(Decimal(repr(v)))
    if not isinstance(v, str):
        return None
    if NUMBER.fullmatch(v):
        return epoch(Decimal(v))
    m = ISO.fullmatch(v)
    if not m or m.group(1) == "0000":
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int(((frac or "") + "000000")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours >= 24 or minutes >= 60:
            return None
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


def value_of(v):
    """(value, accepted)"""
    if isinstance(v, bool):
        return float(v), True
    if isinstance(v, (int, float)):
        f = float(v)
        return (f if math.isfinite(f) else None), True
    if isinstance(v, str) and NUMBER.fullmatch(v):
        f = float(v)
        return (f if math.isfinite(f) else None), True
    return None, False


def expected(body: str):
    """None for an unusable body, else one tuple per element."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("metrics"), list):
        return None
    out = []
    for e in doc["metrics"]:
        if not isinstance(e, dict):
            out.append((None, None, None, False))
            continue
        dev = e.get("device_id") if isinstance(e.get("device_id"), str) else None
        ts = ts_of(e.get("ts"))
        value, accepted = value_of(e.get("value"))
        out.append((dev, ts, value, dev is not None and ts is not None and accepted))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_validation_matches_python_rules(spark, data_dir, scale):
    path = data_dir / scale / "payloads.parquet"
    rows = pq.read_table(path, columns=["batch_id", "body"]).to_pylist()
    want, status = [], {}
    for r in rows:
        parsed = expected(r["body"])
        if parsed is None:
            status.setdefault(r["batch_id"], []).append("invalid")
            continue
        ok = all(p[3] for p in parsed)
        status.setdefault(r["batch_id"], []).append(
            "invalid" if not ok else ("empty" if not parsed else "ok"))
        for pos, (dev, ts, value, good) in enumerate(parsed):
            want.append((r["batch_id"], pos, dev, ts, value, good))
    df = tables.validate_readings(spark, str(data_dir / scale))
    got = [
        (r.batch_id, r.position, r.device_id, r.ts, r.value, r.ok)
        for r in df.collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    receipts = ops.ingest_receipts(ops.check_payloads(tables.payloads(spark, str(data_dir / scale))))
    got_status = {}
    for r in receipts.collect():
        got_status.setdefault(r.batch_id, []).append(r.status)
    assert {k: sorted(v) for k, v in got_status.items()} == {k: sorted(v) for k, v in status.items()}


def _python_statuses(rows):
    out = []
    for r in rows:
        parsed = expected(r["body"])
        if parsed is None:
            out.append((r, "invalid", 0, [(None, "body")]))
            continue
        bad = []
        for pos, e in enumerate(json.loads(r["body"])["metrics"]):
            if not isinstance(e, dict):
                bad.append((pos, "element"))
                continue
            dev, ts, (value, accepted) = parsed[pos][0], parsed[pos][1], value_of(e.get("value"))
            bad += [(pos, f) for f, good in (("device_id", dev is not None), ("ts", ts is not None),
                                               ("value", accepted)) if not good]
        if bad:
            out.append((r, "invalid", 0, bad))
        elif not parsed:
            out.append((r, "empty", 0, []))
        else:
            out.append((r, "ok", len(parsed), []))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_rejections_and_daily_status_match_python_rules(spark, data_dir, scale):
    rows = pq.read_table(data_dir / scale / "payloads.parquet").to_pylist()
    statuses = _python_statuses(rows)
    tables_dir = str(data_dir / scale)

    want_details = sorted((r["batch_id"], pos, f) for r, _, _, bad in statuses for pos, f in bad)
    got_details = sorted(tuple(r) for r in tables.rejection_details(spark, tables_dir).collect())
    assert got_details == want_details

    want_days = {}
    for r, status, count, _ in statuses:
        day = r["received_at"].astimezone(dt.timezone.utc).date()
        batches, readings = want_days.get((day, status), (0, 0))
        want_days[(day, status)] = (batches + 1, readings + count)
    got_days = {(r.dt, r.status): (r.batches, r.readings)
                for r in tables.ingest_status_by_day(spark, tables_dir).collect()}
    assert got_days == want_days

    want_invalid = sorted(r["batch_id"] for r, status, _, _ in statuses if status == "invalid")
    got_invalid = sorted(r.batch_id for r in tables.reject_invalid_batches(spark, tables_dir).collect())
    assert got_invalid == want_invalid
    want_empty = sorted(r["batch_id"] for r, status, _, _ in statuses if status == "empty")
    got_empty = sorted(r.batch_id for r in tables.reject_empty_batches(spark, tables_dir).collect())
    assert got_empty == want_empty


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_resent_batches_match_python(spark, data_dir, scale):
    rows = pq.read_table(data_dir / scale / "payloads.parquet").to_pylist()
    accepted = {}
    for r in rows:
        parsed = expected(r["body"])
        if parsed and all(p[3] for p in parsed):
            accepted[r["batch_id"]] = (r["received_at"], r["body"], len(parsed))
    firsts = {}
    for batch_id, (at, body, _) in accepted.items():
        firsts[body] = min(firsts.get(body, (at, batch_id)), (at, batch_id))
    want = sorted(
        (batch_id, firsts[body][1], n)
        for batch_id, (at, body, n) in accepted.items()
        if firsts[body][1] != batch_id
    )
    got = tables.resent_batches(spark, str(data_dir / scale))
    assert sorted((r.batch_id, r.first_batch_id, r["count"]) for r in got.collect()) == want
    assert all(r.delay_seconds >= 0 for r in got.collect())
