"""Jobs agree with each other on whole tables: ingest, lake lines, end-to-end summary."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fleetlake import operators as ops
from fleetlake.plans import tables
from fleetlake.schemas import SUMMARY_NAMES
from tests.oracle import assert_same_bag


def test_ingest_lands_exactly_the_flattened_readings(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    landed = tables.ingest_batches(spark, tables_dir)
    flat = tables.flatten_batches(spark, tables_dir).select("device_id", "ts", "value", "dt")
    assert_same_bag(landed.columns, landed.collect(), flat.columns, flat.collect())
    receipts = tables.ingest_receipts(spark, tables_dir)
    assert receipts.agg(F.sum("count")).first()[0] == landed.count()


def test_payloads_to_summary_equals_rollup_of_accepted_readings(spark, data_dir):
    tables_dir = str(data_dir / "odd")
    got = tables.payloads_to_summary(spark, tables_dir)
    flat = tables.flatten_batches(spark, tables_dir)
    want = ops.daily_rollup(flat, tables.RUN_TIME).select(*SUMMARY_NAMES)
    assert_same_bag(got.columns, got.collect(), want.columns, want.collect())


def test_json_lines_parse_back_to_their_rows(spark, data_dir):
    tables_dir = str(data_dir / "odd")
    lines = tables.json_line(spark, tables_dir).collect()
    rows = tables.readings(spark, tables_dir).collect()
    back = []
    for r in lines:
        obj = json.loads(r.line)
        assert list(obj) == ["device_id", "ts", "value"]
        back.append((obj["device_id"], obj["ts"], obj["value"], r.dt))
    assert len(back) == len(rows)
    # Both scans read the same file in the same order, so rows line up.
    want = tables.iso_timestamp(spark, tables_dir).select("device_id", "ts_text", "dt").collect()
    values = [None if r.value is None or r.value != r.value else r.value for r in rows]
    got_bag = sorted(back, key=repr)
    want_bag = sorted(
        ((w.device_id, w.ts_text, v, w.dt) for w, v in zip(want, values)), key=repr
    )
    assert got_bag == want_bag


def test_write_raw_round_trips_the_readings(spark, data_dir):
    tables_dir = str(data_dir / "odd")
    back = tables.write_raw(spark, tables_dir)
    original = tables.readings(spark, tables_dir).select(
        "device_id", "ts", F.when(~F.isnan("value"), F.col("value")).alias("value"), "dt"
    )
    assert_same_bag(back.columns, back.collect(), original.columns, original.collect())
