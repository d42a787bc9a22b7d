"""The command line runs the jobs end to end."""

from __future__ import annotations

import json
import os

from fleetlake.cli import main
from fleetlake.sources.summary import read_summary


def test_ingest_then_daily_then_backfill(spark, data_dir, scratch, capsys, monkeypatch):
    tables = data_dir / "sf0.001"
    lake, target = os.path.join(scratch, "lake"), os.path.join(scratch, "summary")
    assert main(["ingest", "--payloads", str(tables / "payloads.parquet"), "--lake", lake], spark) == 0
    statuses = {json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()}
    assert "ok" in statuses
    day = sorted(n for n in os.listdir(os.path.join(lake, "raw")) if n.startswith("dt="))[0][3:]
    monkeypatch.setenv("PROCESS_DATE", day)
    monkeypatch.setenv("ENV", "Staging")
    assert main(["daily", "--lake", lake, "--target", target], spark) == 0
    report = json.loads(capsys.readouterr().out.splitlines()[0])
    assert report["process_date"] == day and report["env"] == "staging" and report["inserted"] > 0
    assert main(["backfill", "--lake", lake, "--target", target, "--first", day, "--last", day], spark) == 0
    again = json.loads(capsys.readouterr().out.splitlines()[0])
    assert again["inserted"] == 0 and again["updated"] == report["inserted"]
    assert read_summary(spark, target).count() == report["inserted"]


def test_replay_reads_a_readings_table(spark, data_dir, scratch, capsys):
    tables = data_dir / "sf0.001"
    target = os.path.join(scratch, "summary")
    args = ["replay", "--runs", str(tables / "etl_runs.parquet"), "--lake", str(tables / "readings.parquet"),
            "--readings-table", "--target", target]
    assert main(args, spark) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert len(rows) == 105 and {r["status"] for r in rows} == {"ok", "failed"}
