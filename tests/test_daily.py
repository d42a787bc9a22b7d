"""The daily job: merge semantics, reports, reruns, backfills and launch-log replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake import operators as ops
from fleetlake.plans.daily import backfill_range, run_daily
from fleetlake.plans.schedule import scheduled_runs
from fleetlake.schemas import READINGS, SUMMARY, SUMMARY_NAMES, enforce_summary_schema
from fleetlake.sources.summary import read_summary, write_daily

T0 = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 1, 3, 6, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 4, 6, tzinfo=dt.timezone.utc)
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _lake(spark):
    # Readings of 2024-01-02 as the golden ingest lands them.
    rows = [
        ("dev-001", T0, 10.0, D2), ("dev-001", T0, 20.5, D2), ("dev-001", T0, -5.0, D2),
        ("dev-002", T0, 0.0, D2), ("dev-003", T0, -1.0, D2), ("dev-001", T0, 10.0, D2),
        ("dev-004", T0, 1.0, D2), ("dev-004", T0, 1.01, D2), ("dev-005", None, None, D2),
        ("dev-006", T0, float("nan"), D2),
    ]
    return spark.createDataFrame(rows, READINGS)


def _target(spark, path):
    rows = [
        ("dev-001", D1, 2, 5.0, 4.0, 6.0, T0),
        ("dev-001", D2, 1, 7.0, 7.0, 7.0, T0),
        ("dev-003", D2, 4, 2.0, 1.0, 3.0, T0),
    ]
    write_daily(spark.createDataFrame(rows, SUMMARY), path)


def _table(spark, path):
    return {
        (r.device_id, r.dt): (r["count"], r.avg_val, r.min_val, r.max_val, r.processed_at)
        for r in read_summary(spark, path).collect()
    }


def _t(x):
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_merge_fixture(spark, scratch):
    path = os.path.join(scratch, "summary")
    _target(spark, path)
    day1 = os.path.join(path, "dt=2024-01-01")
    day1_files = {n: open(os.path.join(day1, n), "rb").read() for n in os.listdir(day1)}
    report = run_daily(spark, _lake(spark), path, D2, T1, "PROD", "job-1").first()
    assert (report.inserted, report.updated, report.affected_rows, report.env) == (2, 1, 3, "prod")
    got = _table(spark, path)
    assert got == {
        ("dev-001", D1): (2, 5.0, 4.0, 6.0, _t(T0)),
        ("dev-001", D2): (3, 13.5, 10.0, 20.5, _t(T1)),
        ("dev-002", D2): (1, 0.0, 0.0, 0.0, _t(T1)),
        ("dev-003", D2): (4, 2.0, 1.0, 3.0, _t(T0)),
        ("dev-004", D2): (2, 1.01, 1.0, 1.01, _t(T1)),
    }
    assert {n: open(os.path.join(day1, n), "rb").read() for n in os.listdir(day1)} == day1_files
    again = run_daily(spark, _lake(spark), path, D2, T2).first()
    assert (again.inserted, again.updated, again.env) == (0, 3, "dev")
    rerun = _table(spark, path)
    assert {k: v[:4] for k, v in rerun.items()} == {k: v[:4] for k, v in got.items()}
    assert rerun[("dev-001", D2)][4] == _t(T2) and rerun[("dev-003", D2)][4] == _t(T0)


def test_empty_day_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "summary")
    _target(spark, path)
    before = _table(spark, path)
    report = run_daily(spark, _lake(spark), path, dt.date(2024, 1, 9), T1).first()
    assert (report.inserted, report.updated, report.affected_rows) == (0, 0, 0)
    assert _table(spark, path) == before


def test_default_day_is_yesterday(spark, scratch):
    path = os.path.join(scratch, "summary")
    report = run_daily(spark, _lake(spark), path, None, T1).first()
    assert report.process_date == D2 and report.inserted == 3


def test_null_required_column_fails_write(spark, scratch):
    rows = [("dev-1", D1, None, 1.0, 1.0, 1.0, T0)]
    bad = spark.createDataFrame(rows, SUMMARY)
    path = os.path.join(scratch, "summary")
    with pytest.raises(Exception, match="count"):
        write_daily(bad, path)
    assert not os.path.exists(os.path.join(path, "dt=2024-01-01"))


def test_enforce_schema_orders_and_casts(spark):
    df = spark.createDataFrame([(1, "d", "2024-01-01", "2024-01-02 00:00:00", 2.0, 1.0, 3.0)],
                               "count int, device_id string, dt string, processed_at string, avg_val double, min_val double, max_val double")
    out = enforce_summary_schema(df)
    assert out.columns == SUMMARY_NAMES
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "date", "bigint", "double", "double", "double", "timestamp"]


def _readings_for_days(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.001" / "readings.parquet"))


def test_backfill_equals_daily_runs(spark, data_dir, scratch):
    raw = _readings_for_days(spark, data_dir)
    target = spark.read.parquet(str(data_dir / "sf0.001" / "device_metrics_agg.parquet"))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write_daily(target, a)
    write_daily(target, b)
    first, last = dt.date(2024, 5, 1), dt.date(2024, 5, 7)
    report = backfill_range(spark, raw, a, first, last, T1)
    assert report.count() == 7
    day = first
    daily_reports = []
    while day <= last:
        daily_reports.append(run_daily(spark, raw, b, day, T1).first())
        day += dt.timedelta(days=1)
    assert _table(spark, a) == _table(spark, b)
    assert sorted(tuple(r) for r in report.collect()) == sorted(tuple(r) for r in daily_reports)


def test_backfill_refuses_bad_bounds(spark, scratch):
    with pytest.raises(ValueError):
        backfill_range(spark, _lake(spark), scratch, None, D2)
    with pytest.raises(ValueError):
        backfill_range(spark, _lake(spark), scratch, D2, D1)


def test_scheduled_runs_equal_sequential_runs(spark, data_dir, scratch):
    tables = data_dir / "sf0.001"
    raw = spark.read.parquet(str(tables / "readings.parquet"))
    target = spark.read.parquet(str(tables / "device_metrics_agg.parquet"))
    runs = spark.read.parquet(str(tables / "etl_runs.parquet"))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write_daily(target, a)
    write_daily(target, b)
    got = {r.run_id: tuple(r) for r in scheduled_runs(spark, runs, raw, a).collect()}

    # Brute force: one daily run per request, in order.
    resolved = runs.select(
        "run_id", "requested_at", "env",
        F.col("process_date").alias("text"),
    ).orderBy("requested_at", "run_id").collect()
    from fleetlake.functions.dates import resolve_process_date
    days = dict(
        (r.run_id, r.d) for r in runs.select(
            "run_id", resolve_process_date(F.col("process_date"), F.col("requested_at")).alias("d")
        ).collect()
    )
    want = {}
    for r in resolved:
        env = "dev" if r.env is None else r.env.lower()
        day = days[r.run_id]
        if day is None:
            want[r.run_id] = (r.run_id, None, env, "failed", 0, 0, 0)
            continue
        rep = run_daily(spark, raw, b, day, r.requested_at).first()
        want[r.run_id] = (r.run_id, day, env, "ok", rep.affected_rows, rep.inserted, rep.updated)
    assert got == want
    assert _table(spark, a) == _table(spark, b)


def test_rollup_groups_device_ids_exactly(spark):
    rows = [("Dev-1", T0, 1.0, D1), ("dev-1", T0, 2.0, D1), (" dev-1", T0, 3.0, D1), ("", T0, 4.0, D1),
            ("dev-1", T0, 2.0, D1)]
    got = {r.device_id: r["count"] for r in ops.daily_rollup(spark.createDataFrame(rows, READINGS), T1).collect()}
    assert got == {"Dev-1": 1, "dev-1": 2, " dev-1": 1, "": 1}


@pytest.mark.parametrize("values, want", [
    ([1.0, 1.01], 1.01),            # mean 1.005 rounds up
    ([2.34, 2.35], 2.35),           # mean 2.345 rounds up
    ([0.1, 0.2, 0.3], 0.2),
    ([1e16, 1e16 + 4], 1.0000000000000002e16),  # exact mean, then the nearest double
    ([1e16, 1e16 + 2], 1e16),                        # a tie between doubles goes to even
    ([1.004, 1.006, 1.005], 1.01),
    ([0.0], 0.0),
    ([999999999999.99] * 40 + [0.01, 0.04], 952380952380.94),  # cents beyond 2**51
    ([999999999999.99] * 3 + [0.02], 750000000000.0),           # mean ...999.9975 rounds up
])
def test_exact_mean_rounds_half_up(spark, values, want):
    rows = [("d", T0, v, D1) for v in values]
    got = ops.avg_value(spark.createDataFrame(rows, READINGS)).first().avg_val
    assert got == want


def test_rollup_plan_aggregates_before_the_shuffle(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "readings.parquet"))
    plan = ops.day_summary(raw, "2024-05-15")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2024-05-15)" in plan or "EqualTo(dt,2024-05-15)" in plan
    assert "ReadSchema: struct<device_id:string,value:double,dt:date>" in plan


def test_daily_run_reads_the_lake_root(spark, scratch):
    from fleetlake.sources.lake import write_raw

    lake_root, path = os.path.join(scratch, "lake"), os.path.join(scratch, "summary")
    write_raw(_lake(spark), lake_root)
    _target(spark, path)
    report = run_daily(spark, lake_root, path, D2, T1).first()
    assert (report.inserted, report.updated) == (2, 1)
    assert _table(spark, path)[("dev-004", D2)][:4] == (2, 1.01, 1.0, 1.01)


def test_upsert_ignores_source_days_not_listed(spark, scratch):
    from fleetlake.plans.daily import upsert_days

    path = os.path.join(scratch, "summary")
    _target(spark, path)
    before = _table(spark, path)
    source = ops.daily_rollup(_lake(spark), T1)  # all rows are of 2024-01-02
    assert upsert_days(spark, source, path, [D1]) == {}
    assert _table(spark, path) == before
