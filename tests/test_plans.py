"""Physical plans: no Python in any query, aggregation before the shuffle, map-only ingest."""

from __future__ import annotations

import re

import pytest

from fleetlake.plans import tables

PURE = [
    "validate_readings", "reject_invalid_batches", "reject_empty_batches", "flatten_batches",
    "ingest_receipts", "rejection_details", "ingest_status_by_day", "to_utc", "coerce_value",
    "late_readings_by_day", "require_partition_filter", "filter_day", "filter_non_negative",
    "iso_timestamp", "json_line", "enforce_summary_schema", "daily_rollup", "day_summary",
    "merge_match", "merge_update", "merge_insert", "run_report", "process_date", "avg_value",
    "summary_drift", "device_activity", "resent_batches",
]
INGEST = ["validate_readings", "reject_invalid_batches", "reject_empty_batches", "flatten_batches",
          "ingest_receipts", "rejection_details", "to_utc", "coerce_value"]
AGGREGATES = ["daily_rollup", "day_summary", "avg_value", "late_readings_by_day",
              "ingest_status_by_day", "device_activity", "summary_drift"]


def _plan(spark, data_dir, name) -> str:
    df = getattr(tables, name)(spark, str(data_dir / "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    assert not re.search(r"Python|ArrowEval|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", INGEST)
def test_ingest_shuffles_only_to_spread_its_input(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert all(kind == "RoundRobinPartitioning" for kind in exchanges), exchanges


@pytest.mark.parametrize("name", AGGREGATES)
def test_aggregates_combine_before_the_shuffle(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    assert "partial_" in plan
