"""Repairing the summary, merging lake files and recovering rejected readings."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from fleetlake.plans import compaction
from fleetlake.plans.compaction import compact_raw
from fleetlake.plans.recovery import recover_rejected
from fleetlake.plans.repair import repair_summary
from fleetlake.schemas import PAYLOADS, READINGS, SUMMARY
from fleetlake.sources.lake import scan_raw
from fleetlake.sources.payloads import read_payloads
from fleetlake.sources.summary import read_summary, write_daily

UTC = dt.timezone.utc
OLD, NEW, LATER = (dt.datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3))
DAY = [dt.date(2024, 1, d) for d in range(1, 7)]


def files_of(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()}


def test_repair_summary(spark, scratch):
    readings = [
        ("a", None, 1.0, DAY[0]), ("a", None, 2.0, DAY[0]),
        ("a", None, 4.0, DAY[1]), ("b", None, 5.0, DAY[1]), ("c", None, 6.0, DAY[1]), ("d", None, 7.0, DAY[1]),
        ("a", None, -1.0, DAY[2]),
        ("a", None, 3.0, DAY[3]),
    ]
    target = [
        ("a", DAY[0], 2, 1.5, 1.0, 2.0, OLD),  # right
        ("a", DAY[1], 1, 4.0, 4.0, 4.0, OLD),  # right, on a day with wrong rows
        ("b", DAY[1], 1, 5.0, 5.0, 5.0, OLD), ("b", DAY[1], 1, 5.0, 5.0, 5.0, OLD),  # repeated
        ("c", DAY[1], 1, None, 6.0, 6.0, OLD),  # a missing figure
        ("x", DAY[1], 1, 9.0, 9.0, 9.0, OLD),  # without readings
        ("a", DAY[2], 1, 9.0, 9.0, 9.0, OLD),  # a day without clean readings
        ("z", DAY[4], 1, 9.0, 9.0, 9.0, OLD), ("z", DAY[4], 1, 9.0, 9.0, 9.0, OLD),  # a day the lake lacks
    ]
    path = os.path.join(scratch, "summary")
    write_daily(spark.createDataFrame(target, SUMMARY), path)
    raw = spark.createDataFrame(readings, READINGS)
    untouched = files_of(f"{path}/dt=2024-01-01") | files_of(f"{path}/dt=2024-01-05")
    assert repair_summary(spark, raw, path, NEW) == DAY[1:4]

    def rows():
        return sorted((*r[:6], r[6].astimezone(UTC).month) for r in read_summary(spark, path).collect())

    assert rows() == sorted([
        ("a", DAY[0], 2, 1.5, 1.0, 2.0, 1), ("a", DAY[1], 1, 4.0, 4.0, 4.0, 1), ("b", DAY[1], 1, 5.0, 5.0, 5.0, 2),
        ("c", DAY[1], 1, 6.0, 6.0, 6.0, 2), ("d", DAY[1], 1, 7.0, 7.0, 7.0, 2), ("a", DAY[3], 1, 3.0, 3.0, 3.0, 2),
        ("z", DAY[4], 1, 9.0, 9.0, 9.0, 1), ("z", DAY[4], 1, 9.0, 9.0, 9.0, 1),
    ])
    assert files_of(f"{path}/dt=2024-01-01") | files_of(f"{path}/dt=2024-01-05") == untouched
    before = files_of(path)
    assert repair_summary(spark, raw, path, LATER) == []
    assert files_of(path) == before


def make_lake(root):
    """Made-up lake files, with repeated lines, odd numbers, a carriage return and no last newline."""
    lines = {
        "raw/dt=2024-01-01/a.jsonl": b'{"value":1e+16}\n{"value":NaN}\n',
        "raw/dt=2024-01-01/b.jsonl": b'{"value":1e+16}\n\n{"device_id":"\\u00e9 \r x"}',
        "raw/dt=2024-01-01/c.jsonl": b'{"value":1e+16}\n',
        "raw/dt=2024-01-02/a.jsonl": b'{"value":2}\n',
        "raw/dt=2024-01-03/a.jsonl": b'{"value":3}\n' * 50,
        "raw/dt=2024-01-03/b.jsonl": b'{"value":4}\n{"value":5}\n' * 25,
        "raw/dt=2024-01-03/c.jsonl": b'{"value":6}\n' * 10,
        "raw-staging/dt=2024-01-01/a.jsonl": b'{"value":7}\n',
        "raw-staging/dt=2024-01-01/b.jsonl": b'{"value":8}\n',
    }
    for name, body in lines.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)


def lines_by_day(root):
    found = {}
    for folder in Path(root, "raw").glob("dt=*"):
        bodies = [p.read_bytes() for p in folder.iterdir() if p.name[0] not in "._"]
        found[folder.name] = sorted(line for body in bodies for line in body.removesuffix(b"\n").split(b"\n"))
    return found


def test_compact_raw(spark, scratch):
    make_lake(scratch)
    before, staging = lines_by_day(scratch), files_of(f"{scratch}/raw-staging")
    found = [tuple(row) for row in compact_raw(spark, scratch, file_bytes=700).orderBy("dt").collect()]
    assert found[:2] == [(DAY[0], 3, 1, 6), (DAY[1], 1, 1, 1)]
    assert found[2][:2] == (DAY[2], 3) and found[2][2] <= 2 and found[2][3] == 110
    assert lines_by_day(scratch) == before
    assert files_of(f"{scratch}/raw-staging") == staging
    merged = files_of(f"{scratch}/raw")
    assert [row["files_before"] for row in compact_raw(spark, scratch, file_bytes=700).orderBy("dt").collect()][:2] == [1, 1]
    assert files_of(f"{scratch}/raw/dt=2024-01-01").items() <= merged.items()


@pytest.mark.parametrize("steps", range(6))
def test_a_stopped_merge_loses_no_line(spark, scratch, monkeypatch, steps):
    make_lake(scratch)
    before, left = lines_by_day(scratch), [steps]
    real = compaction.move

    def stops(*args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        real(*args)

    monkeypatch.setattr(compaction, "move", stops)
    try:
        compact_raw(spark, scratch)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(compaction, "move", real)
    late = Path(scratch, "raw/dt=2024-01-03/late.jsonl")  # arrives before the next run
    late.parent.mkdir(exist_ok=True)
    late.write_bytes(b'{"value":9}\n')
    compact_raw(spark, scratch)
    before["dt=2024-01-03"] = sorted([*before["dt=2024-01-03"], b'{"value":9}'])
    assert lines_by_day(scratch) == before


def test_recover_rejected(spark, scratch):
    at = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=UTC)
    good = '{"device_id":"%s","ts":"2024-01-01T00:00:00Z","value":%s}'
    body = lambda *items: '{"metrics":[%s]}' % ",".join(items)
    bad = '{"device_id":null,"ts":"2024-01-01","value":1}'
    payloads = [
        ("p1", at(3), body(good % ("a", "1"), good % ("a", "NaN"), bad)),
        ("p2", at(2), body(good % ("a", "1.0"), bad, good % ("b", "-0.0"), good % ("b", "0"))),
        ("p2", at(2), body(good % ("a", "1.0"), bad, good % ("b", "-0.0"), good % ("b", "0"))),
        ("p3", at(5), body(good % ("c", "5"), bad)),
        ("p4", at(9), body(good % ("c", "5.0"))),  # the client has sent it again
        ("p5", at(1), '{"metrics":[]}'),
        ("p6", at(1), "no json"),
    ]  # made up for this test
    frame = spark.createDataFrame(payloads, PAYLOADS)
    landed = lambda: sorted((r["device_id"], str(r["value"]), r["dt"]) for r in scan_raw(spark, scratch, DAY[0], DAY[5]).collect())
    want = [("a", "1.0", DAY[1]), ("a", "None", DAY[2]), ("b", "0.0", DAY[1])]
    assert recover_rejected(spark, frame, scratch).count() == 3
    assert landed() == want
    before = files_of(f"{scratch}/raw/dt=2024-01-02")
    assert recover_rejected(spark, frame, scratch).count() == 0
    assert landed() == want and before.items() <= files_of(f"{scratch}/raw/dt=2024-01-02").items()


def test_broken_upload_is_read(spark, scratch):
    Path(scratch, "cut.json").write_bytes('{"metrics":["é'.encode()[:-1])
    Path(scratch, "empty.json").write_bytes(b"")
    Path(scratch, "fine.json").write_bytes('{"é": "\r\n "}\n'.encode())
    found = {row["batch_id"]: row["body"] for row in read_payloads(spark, scratch).collect()}
    assert found == {"cut": '{"metrics":["�', "empty": "", "fine": '{"é": "\r\n "}\n'}
