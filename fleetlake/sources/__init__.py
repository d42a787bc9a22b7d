"""Sources and sinks: stored payloads, the raw JSON Lines lake, the summary table."""

from fleetlake.sources.lake import (
    infer_raw,
    require_day_bounds,
    require_partition_filter,
    scan_raw,
    write_raw,
)
from fleetlake.sources.payloads import read_payloads
from fleetlake.sources.summary import read_summary, write_daily

__all__ = [
    "infer_raw",
    "read_payloads",
    "read_summary",
    "require_day_bounds",
    "require_partition_filter",
    "scan_raw",
    "write_daily",
    "write_raw",
]
