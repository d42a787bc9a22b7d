"""Column functions for the daily job's parameters: process dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two digits joined by hyphens.
ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"


def parse_iso_day(text: Column) -> Column:
    """A strict ``YYYY-MM-DD`` naming a real calendar date, else null."""
    return F.when(
        text.rlike(ISO_DAY) & (F.substring(text, 1, 4) != "0000"), text.try_cast("date")
    )


def resolve_process_date(text: Column, requested_at: Column) -> Column:
    """The day a launch asks for.

    Null or empty text means yesterday in UTC at ``requested_at``; other text
    must be a strict ISO day, else the result is null (the run fails).
    """
    return F.when(
        text.isNull() | (text == ""), F.date_sub(F.to_date(requested_at), 1)
    ).otherwise(parse_iso_day(text))


def env_label(env: Column) -> Column:
    """Environment label: lower-cased as typed, not trimmed; null means dev."""
    return F.coalesce(F.lower(env), F.lit("dev"))
