"""DataFrame-to-DataFrame operators: validation, rollup, merge and audits."""

from fleetlake.operators.audit import (
    device_activity,
    ingest_status_by_day,
    late_readings_by_day,
    resent_batches,
    summary_drift,
)
from fleetlake.operators.devices import (
    device_outages,
    latest_readings,
    reading_history,
    time_weighted_means,
    unusual_days,
)
from fleetlake.operators.merge import (
    merge_actions,
    merge_insert,
    merge_match,
    merge_update,
    merge_upsert,
)
from fleetlake.operators.rollup import (
    avg_value,
    daily_rollup,
    day_summary,
    device_figures,
    stamp_processed_at,
    filter_day,
    filter_days,
    filter_non_negative,
)
from fleetlake.operators.validate import (
    assign_arrival_day,
    check_payloads,
    check_readings,
    coerce_value,
    flatten_batches,
    ingest_receipts,
    project_readings,
    reject_empty_batches,
    reject_invalid_batches,
    rejection_details,
    to_utc,
    validate_readings,
)

__all__ = [
    "assign_arrival_day",
    "avg_value",
    "check_payloads",
    "check_readings",
    "coerce_value",
    "daily_rollup",
    "day_summary",
    "device_activity",
    "device_figures",
    "device_outages",
    "filter_day",
    "filter_days",
    "filter_non_negative",
    "flatten_batches",
    "ingest_receipts",
    "ingest_status_by_day",
    "late_readings_by_day",
    "latest_readings",
    "merge_actions",
    "merge_insert",
    "merge_match",
    "merge_update",
    "merge_upsert",
    "project_readings",
    "reading_history",
    "reject_empty_batches",
    "reject_invalid_batches",
    "rejection_details",
    "resent_batches",
    "stamp_processed_at",
    "summary_drift",
    "time_weighted_means",
    "to_utc",
    "unusual_days",
    "validate_readings",
]
