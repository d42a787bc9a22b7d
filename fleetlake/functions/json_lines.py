"""Serialising readings as the one-line JSON objects the raw lake stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import iso_timestamp
from fleetlake.functions.values import finite_or_null


def json_line(device_id: Column, ts: Column, value: Column) -> Column:
    """``{"device_id":..,"ts":..,"value":..}`` with keys in that order.

    ``ts`` is written as ISO text in UTC, non-finite values and other nulls
    as JSON null.
    """
    return F.to_json(
        F.struct(
            device_id.alias("device_id"),
            iso_timestamp(ts).alias("ts"),
            finite_or_null(value).alias("value"),
        ),
        {"ignoreNullFields": "false"},
    )
