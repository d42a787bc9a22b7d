"""Column functions: built-in Spark expressions for times, values and lines."""

from fleetlake.functions.dates import env_label, parse_iso_day, resolve_process_date
from fleetlake.functions.json_lines import json_line
from fleetlake.functions.timestamps import (
    arrival_date,
    batch_key,
    epoch_to_utc,
    iso_timestamp,
    parse_iso_utc,
    to_utc,
)
from fleetlake.functions.values import (
    finite_or_null,
    is_non_negative,
    max_value,
    mean_half_up_2dp,
    min_value,
    reading_count,
    value_accepted,
    value_from_parts,
)

__all__ = [
    "arrival_date",
    "batch_key",
    "env_label",
    "epoch_to_utc",
    "finite_or_null",
    "is_non_negative",
    "iso_timestamp",
    "max_value",
    "min_value",
    "json_line",
    "mean_half_up_2dp",
    "parse_iso_day",
    "parse_iso_utc",
    "reading_count",
    "to_utc",
    "resolve_process_date",
    "value_accepted",
    "value_from_parts",
]
