"""Device jobs against plain Python over made-up readings, one device sending 40% of them."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median
from fractions import Fraction

import pytest

from fleetlake import operators as ops
from fleetlake.schemas import READINGS
from fleetlake.sources.history import read_history, write_history

UTC = dt.timezone.utc
REPORT = dt.datetime(2024, 3, 1, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def made_up_readings():
    draw = random.Random(8)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(3000):
        device = "hot" if draw.random() < 0.4 else draw.choice(["a", "b", "c", " a", ""])
        at = start + dt.timedelta(hours=draw.choice([0, 24, 48, 700, 1000]) + draw.randint(0, 60), minutes=draw.choice([0, 0, 30]))
        value = draw.choice([None, float("nan"), -0.0, 0.0, 1.5, -2.0, 3.25, 1e16])
        rows.append((device, draw.choice([at] * 9 + [None]), value, at.date() + dt.timedelta(days=draw.randint(0, 2))))
    rows += [("old", dt.datetime(1970, 1, 2, tzinfo=UTC), 1.0, dt.date(2024, 1, 1)), ("silent", None, 1.0, dt.date(2024, 1, 1))]
    # Exactly 24 hours apart, then a microsecond more.
    for micros in (0, 24 * 3600 * 10**6, 48 * 3600 * 10**6 + 1):
        rows.append(("edge", REPORT - dt.timedelta(days=3) + dt.timedelta(microseconds=micros), 1.0, dt.date(2024, 2, 27)))
    return rows


ROWS = made_up_readings()


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, READINGS).repartition(5)


def plain(rows):
    """Rows as comparable text, with times in UTC and zeros of one sign."""
    out = []
    for row in rows:
        values = [v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row]
        out.append(repr([0.0 if v == 0 and isinstance(v, float) else v for v in values]))
    return sorted(out)


def test_latest_readings(raw):
    rank = lambda v: (0, 0) if v is None else (1, 0) if math.isnan(v) else (2, v)
    best = {}
    for device, ts, value, day in ROWS:
        if ts and (device not in best or (ts, day, rank(value)) > best[device][0]):
            best[device] = (ts, day, rank(value)), (device, ts, value, day)
    assert plain(ops.latest_readings(raw).collect()) == plain(row for _, row in best.values())


def test_reading_history(spark, raw, scratch):
    found = defaultdict(list)
    for device, ts, value, day in ROWS:
        if ts:
            found[device, ts, "nan" if value is not None and math.isnan(value) else value].append(day)
    want = [
        (device, ts, float("nan") if value == "nan" else value, ts.date(), min(days), len(days))
        for (device, ts, value), days in found.items()
    ]
    write_history(ops.reading_history(raw), f"{scratch}/history")
    history = read_history(spark, f"{scratch}/history")
    assert plain(history.collect()) == plain(want)
    assert history.agg({"copies": "sum"}).first()[0] == sum(ts is not None for _, ts, _, _ in ROWS)


def test_device_outages(raw):
    times = defaultdict(set)
    for device, ts, _, _ in ROWS:
        if ts and ts.year >= 2000:
            times[device].add(ts)
    want = []
    for device, found in times.items():
        found = sorted(found)
        for a, b in zip(found, found[1:] + [None]):
            if (b or REPORT) - a > 24 * HOUR:
                want.append((device, a, b, ((b or REPORT) - a) // dt.timedelta(seconds=1)))
    assert plain(ops.device_outages(raw, REPORT).collect()) == plain(want)
    assert sum(row[0] == "edge" for row in want) == 1


def test_unusual_days(spark, raw):
    start = dt.date(2024, 1, 1)
    means = [10.0, 10.1, 10.2, 10.3, 10.4, 10.5, 10.6, 10.8, 10.81, 10.3]
    steady = [5.0] * 8 + [5.01]
    rows = [("x", None, v, start + dt.timedelta(days=2 * i)) for i, v in enumerate(means)]
    rows += [("y", None, v, start + dt.timedelta(days=i)) for i, v in enumerate(steady)]
    # Typical 10.3 and spread 0.2: 11.3 is exactly five times the spread away, 11.31 more.
    rows += [(d, None, v, start + dt.timedelta(days=i)) for d, last in (("at", 11.3), ("over", 11.31)) for i, v in enumerate(means[:7] + [last])]
    found = {(r["device_id"], r["dt"]): tuple(r)[2:] for r in ops.unusual_days(spark.createDataFrame(rows, READINGS)).collect()}
    assert found.pop(("at", start + dt.timedelta(days=7))) == (11.3, 10.3, 0.2, False)
    assert found.pop(("over", start + dt.timedelta(days=7))) == (11.31, 10.3, 0.2, True)
    assert found.pop(("y", start + dt.timedelta(days=7))) == (5.0, 5.0, 0.0, False)
    assert found.pop(("y", start + dt.timedelta(days=8))) == (5.01, 5.0, 0.0, True)
    for i in (7, 8, 9):
        recent = [Fraction(str(v)) for v in means[i - 7 : i]]
        typical = median(recent)
        spread = median(abs(v - typical) for v in recent)
        unusual = abs(Fraction(str(means[i])) - typical) > 5 * spread
        assert found.pop(("x", start + dt.timedelta(days=2 * i))) == (means[i], float(typical), float(spread), unusual)
    assert not found


def test_time_weighted_means(raw):
    points = defaultdict(dict)
    for device, ts, value, _ in ROWS:
        if ts and value is not None and value >= 0:
            points[device][ts] = max(value, points[device].get(ts, 0))
    micro = dt.timedelta(microseconds=1)
    totals = defaultdict(lambda: [0, Fraction(0)])
    for device, values in points.items():
        times = sorted(values)
        for at, following in zip(times, times[1:] + [None]):
            end = min(following or at + 24 * HOUR, at + 24 * HOUR)
            midnight = at.replace(hour=0, minute=0, second=0, microsecond=0) + 24 * HOUR
            for a, b in ((at, min(end, midnight)), (midnight, end)):
                if b > a:
                    totals[device, a.date()][0] += (b - a) // micro
                    totals[device, a.date()][1] += (b - a) // micro * Fraction(values[at])
    found = {(r["device_id"], r["day"]): r for r in ops.time_weighted_means(raw).collect()}
    assert found.keys() == totals.keys()
    for key, (micros, weighted) in totals.items():
        assert found[key]["seconds"] == micros / 1e6
        assert found[key]["mean_val"] == pytest.approx(float(weighted / micros), rel=1e-12)
