"""Small inputs with the rows they must give, written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake import functions as fn
from fleetlake import operators as ops
from fleetlake.plans.daily import run_report
from fleetlake.schemas import READINGS, SUMMARY
from fleetlake.sources.summary import write_daily

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)
OLD, NEW = dt.datetime(2024, 6, 1, tzinfo=UTC), dt.datetime(2024, 7, 1, tzinfo=UTC)
AT = lambda day, hour=12: dt.datetime(2024, 5, day, hour, tzinfo=UTC)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame(
        [
            ("a", D1, 9, 9.0, 9.0, 9.0, OLD),
            ("twice", D1, 1, 1.0, 1.0, 1.0, OLD),
            ("twice", D1, 2, 2.0, 2.0, 2.0, OLD),
            ("a", D2, 5, 5.0, 5.0, 5.0, OLD),
        ],
        SUMMARY,
    )


@pytest.fixture(scope="module")
def source(spark):
    return spark.createDataFrame(
        [("a", D1, 1, 4.0, 4.0, 4.0, NEW), ("twice", D1, 3, 3.0, 3.0, 3.0, NEW), ("A", D1, 7, 7.0, 7.0, 7.0, NEW)], SUMMARY
    )


def test_merge_match(target, source):
    assert rows(ops.merge_match(target, source), "device_id", "count", "action") == [
        ("A", 7, "insert"), ("a", 1, "update"), ("twice", 3, "update"),
    ]


def test_merge_update_repeats_a_repeated_key(target, source):
    assert rows(ops.merge_update(target, source), "device_id", "dt", "count", "avg_val") == [
        ("a", D1, 1, 4.0), ("twice", D1, 3, 3.0), ("twice", D1, 3, 3.0),
    ]


def test_merge_insert(target, source):
    assert rows(ops.merge_insert(target, source), "device_id", "dt", "count") == [("A", D1, 7)]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [
            ("a", AT(1), 1.0, D1), ("a", AT(1, 23), -1.0, D1), ("b", AT(2), 2.0, D1), ("twice", None, 0.0, D1),
            ("a", AT(1), 5.0, D2), ("b", AT(2), None, D2), ("a", AT(3), float("nan"), D3),
        ],
        READINGS,
    )


def test_filter_day_goes_by_arrival(raw):
    assert rows(ops.filter_day(raw, D2), "device_id", "value") == [("a", 5.0), ("b", None)]


def test_run_report_counts_every_overwritten_row(target, raw):
    report = run_report(target, raw, D1, env="PROD", job_id="j1")
    assert rows(report) == [(D1, "prod", "j1", 4, 1, 3)]


def test_late_readings_by_day(raw):
    assert rows(ops.late_readings_by_day(raw), "dt", "earlier", "same_day", "later", "no_time", "total") == [
        (D1, 0, 2, 1, 1, 4), (D2, 1, 1, 0, 0, 2), (D3, 0, 1, 0, 0, 1),
    ]


def test_device_activity(raw):
    found = {row["device_id"]: tuple(row)[1:] for row in ops.device_activity(raw).collect()}
    assert found == {"a": (D1, D3, 3, 4, 2), "b": (D1, D2, 2, 2, 1), "twice": (D1, D1, 1, 1, 1)}


def test_summary_drift(target, raw):
    assert rows(ops.summary_drift(target, raw), "device_id", "dt", "issue") == [
        ("a", D1, "stale"), ("a", D2, "stale"), ("b", D1, "missing"), ("twice", D1, "duplicate"),
    ]


def test_process_date(spark):
    at = dt.datetime(2024, 3, 1, 0, 30, tzinfo=UTC)
    given = ["2024-02-30", None, "", "2024-05-09", "2024/05/09", " 2024-05-04", "yesterday"]
    frame = spark.createDataFrame([(g, at) for g in given], "asked string, at timestamp")
    found = [r[0] for r in frame.select(fn.resolve_process_date(F.col("asked"), F.col("at"))).collect()]
    assert found == [None, dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2024, 5, 9), None, None, None]


def test_summary_files_are_sorted_by_device(spark, scratch):
    ids = [f"d{i * 7919 % 1000:04d}" for i in range(1000)]
    frame = spark.createDataFrame([(d, D1, 1, 1.0, 1.0, 1.0, OLD) for d in ids], SUMMARY)
    write_daily(frame.repartition(7), scratch + "/summary")
    folder, ranges = f"{scratch}/summary/dt=2024-05-01", []
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            found = [r[0] for r in spark.read.parquet(f"{folder}/{name}").select("device_id").collect()]
            assert found == sorted(found)
            ranges.append((found[0], found[-1]))
    ranges.sort()
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))


@pytest.mark.parametrize(
    ("text", "micros"),
    [
        ("1704189600.9999999999999e0", 1704189600999999),
        ("17041896009999999999999999999e-19", 1704189600999999),
        ("1.7041896005e9", 1704189600500000),
        ("-0.00000000000000000019e19", -1900000),
        ("0e999999999999", 0),
        ("5e999999999999", None),
        ("5e-999999999999", 0),
        ("0e99", 0),
        ("5e-30", 0),
        ("1e99", None),
        ("1.5E3", 1500000000),
        (".5e+1", 5000000),
    ],
)
def test_exponent_times_are_cut(spark, text, micros):
    found = spark.range(1).select(F.unix_micros(fn.to_utc(F.lit(text)))).first()[0]
    assert found == micros
