"""End-to-end jobs: ingest, the daily job, backfills and launch-log replays."""

from fleetlake.plans.daily import backfill_range, run_daily, run_report, upsert_days
from fleetlake.plans.end_to_end import payloads_to_summary
from fleetlake.plans.ingest import ingest_batches
from fleetlake.plans.schedule import resolve_runs, scheduled_runs

__all__ = [
    "backfill_range",
    "ingest_batches",
    "payloads_to_summary",
    "resolve_runs",
    "run_daily",
    "run_report",
    "scheduled_runs",
    "upsert_days",
]
