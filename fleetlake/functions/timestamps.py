"""Column functions for reading times: parsing to UTC, ISO text, arrival days.

All functions return built-in Spark expressions, so they run inside
whole-stage code generation.  They assume a UTC session (see
``fleetlake.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: a day, then optionally "T" or one space, a time, a fraction of
# any length and a "Z" or "+HH:MM" / "-HH:MM" offset.  No offset means UTC.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\z"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent, no spaces.
DECIMAL_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# Epoch numbers whose magnitude exceeds this are milliseconds, else seconds.
MILLIS_ABOVE = 2e10

# Epoch bounds of the instants 0001-01-01T00:00:00 and 9999-12-31T23:59:59.999999,
# in seconds and in milliseconds.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799.999999
FIRST_MILLI, LAST_MILLI = -62135596800000, 253402300799999.999

NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_iso_utc(text: Column) -> Column:
    """ISO text to a UTC instant, or null when it is not an accepted form.

    The strict pattern gates Spark's cast, which cuts fraction digits past
    microseconds and gives null for impossible dates and times.  Text with no
    offset is read in the session zone, which fleetlake pins to UTC.  Offsets
    up to 23:59 are accepted, beyond the cast's own +/-18:00.
    """
    accepted = text.rlike(ISO_TIME) & ~text.startswith("0000")
    return F.when(accepted, F.coalesce(text.try_cast("timestamp"), _wide_offset(text)))


def _wide_offset(text: Column) -> Column:
    """ISO text whose offset lies beyond Spark's +/-18:00 but under 24 hours.

    The offset is stripped, the local time cast in UTC, and the offset
    subtracted.  Only reached when the direct cast gives null.
    """
    n = F.length(text)
    hours = F.substring(text, -5, 2).try_cast("int")
    minutes = F.substring(text, -2, 2).try_cast("int")
    local = F.substring(text, F.lit(1), n - F.lit(6)).try_cast("timestamp")
    shift = F.make_dt_interval(F.lit(0), hours, minutes, F.lit(0))
    return F.when(
        text.rlike(r"[+-]\d{2}:\d{2}\z") & (hours < 24) & (minutes < 60),
        F.when(F.substring(text, -6, 1) == "+", local - shift).otherwise(local + shift),
    )


def _cut_exponent_form(text: Column) -> Column:
    """A number with an exponent, cut after 12 fraction digits.

    Its digits up to that place are kept, zeros filling any that are missing, and the point set anew.
    """
    part = lambda pattern: F.regexp_extract(text, pattern, 1)
    whole, exponent = part(r"^[+-]?(\d*)"), part(r"[eE]([+-]?\d+)\z")
    far = F.when(exponent.startswith("-"), F.lit(-1000000)).otherwise(F.lit(1000000))
    exponent = F.greatest(F.coalesce(exponent.try_cast("int"), far), F.lit(-1000000))
    # More digits than this can't name an instant, and zero stays zero.
    kept = F.least(F.length(whole).cast("long") + exponent + F.lit(12), F.lit(1000))
    digits = F.rpad(F.concat(whole, part(r"\.(\d*)")), F.greatest(kept, F.lit(0)).cast("int"), "0")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("0"), digits, F.lit("e-12"))


def epoch_number(text: Column) -> Column:
    """Epoch text as an exact decimal, cut after 12 fraction digits (null when it is no number).

    Digits are cut as text, because the decimal cast would round them.
    """
    cut = F.when(text.rlike("[eE]"), _cut_exponent_form(text)).otherwise(
        F.regexp_replace(text, r"^([+-]?\d*\.\d{12})\d+\z", "$1")
    )
    return F.when(text.rlike(DECIMAL_NUMBER), cut.try_cast("decimal(38,12)"))


def epoch_in_range(x: Column) -> Column:
    """Whether an epoch number names an instant in years 1 to 9999."""
    return F.when(
        F.abs(x) > F.lit(MILLIS_ABOVE), x.between(F.lit(FIRST_MILLI), F.lit(LAST_MILLI))
    ).otherwise(x.between(F.lit(FIRST_SECOND), F.lit(LAST_SECOND)))


def epoch_instant(x: Column) -> Column:
    """An in-range epoch number (seconds, or milliseconds above 2e10) as an instant.

    Digits past microseconds are cut toward zero.
    """
    micros = F.when(F.abs(x) > F.lit(MILLIS_ABOVE), x * F.lit(1000)).otherwise(x * F.lit(1000000))
    return F.timestamp_micros(micros.cast("bigint"))


def epoch_to_utc(number_text: Column) -> Column:
    """Epoch text to a UTC instant, or null when it is not an in-range number."""
    x = epoch_number(number_text)
    return F.when(epoch_in_range(x), epoch_instant(x))


def to_utc(text: Column) -> Column:
    """Time text in any accepted form to a UTC instant, else null.

    A plain number is epoch time (seconds, or milliseconds above 2e10 in
    magnitude); other text must be ISO (see ``parse_iso_utc``).
    """
    return F.when(text.rlike(DECIMAL_NUMBER), epoch_to_utc(text)).otherwise(parse_iso_utc(text))


def is_numeric_variant(kind: Column) -> Column:
    """True when a ``schema_of_variant`` result names a number type."""
    return kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")


def iso_timestamp(ts: Column) -> Column:
    """ISO text in UTC as the raw lake stores it.

    ``YYYY-MM-DDTHH:MM:SS+00:00`` when the fraction of a second is zero, else
    with exactly six fraction digits.  Null stays null.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    # The fraction from the epoch microseconds: cheaper than a second format.
    micros = F.pmod(F.unix_micros(ts), F.lit(1000000))
    frac = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(whole, frac, F.lit("+00:00"))


def arrival_date(received_at: Column) -> Column:
    """The UTC day a batch arrived: the partition its readings land in."""
    return F.to_date(received_at)


def batch_key(prefix: str | Column, received_at: Column, batch_id: Column) -> Column:
    """Lake object key acknowledging a batch.

    ``<prefix>/dt=YYYY-MM-DD/metrics-YYYYMMDDTHHMMSSZ-<h>.jsonl`` with the UTC
    day and second of arrival and ``h`` the first 8 hex digits of the SHA-256
    of the batch id, so that retries of a task name a batch the same way.
    """
    prefix_col = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(
        prefix_col,
        F.lit("/dt="),
        F.date_format(received_at, "yyyy-MM-dd"),
        F.lit("/metrics-"),
        F.date_format(received_at, "yyyyMMdd'T'HHmmss'Z'"),
        F.lit("-"),
        F.substring(F.sha2(batch_id, 256), 1, 8),
        F.lit(".jsonl"),
    )
