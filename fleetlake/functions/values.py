"""Column functions for reading values: coercion, cleaning and the exact mean."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import DECIMAL_NUMBER, is_numeric_variant

# Fraction digits kept of a value: all of its shortest form from 0.00001 up.
FRACTION_DIGITS = 21
# From here on doubles are whole numbers.
WHOLE_FROM = float(1 << 53)
# Values at or above this, far beyond any reading, leave their group a floating-point mean.
EXACT_BELOW = 1e28
# Below this, a double's spacing is under 0.01, so at most one two-decimal
# number maps to it and whole cents can be recovered exactly.
CENTS_BELOW = 1e12
# Cents are summed as two longs: the bits above and below this position.
CENT_BITS = 24


def finite_or_null(x: Column) -> Column:
    """Null in place of NaN and the infinities."""
    return F.when(~(F.isnan(x) | x.isin(float("inf"), float("-inf"))), x)


def value_from_parts(kind: Column, text: Column, number: Column) -> Column:
    """A ``value`` field as a double, given its variant type name, text and number.

    JSON numbers are taken as they are; a string holding exactly a decimal
    number is parsed; booleans give 1.0 and 0.0; NaN and the infinities give
    null.  Anything else gives null.
    """
    raw = (
        F.when(is_numeric_variant(kind), number)
        .when((kind == "STRING") & text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
        .when(kind == "BOOLEAN", F.when(text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
    )
    return finite_or_null(raw)


def value_accepted(kind: Column, text: Column) -> Column:
    """Whether a ``value`` field is acceptable: a number, a decimal string or a boolean."""
    return F.coalesce(
        is_numeric_variant(kind)
        | ((kind == "STRING") & text.rlike(DECIMAL_NUMBER))
        | (kind == "BOOLEAN"),
        F.lit(False),
    )


def is_non_negative(value: Column) -> Column:
    """The cleaning rule: a number >= 0.  Null and NaN fail, zero passes."""
    return (value >= 0) & ~F.isnan(value)


def mean_half_up_2dp(value: Column) -> Column:
    """Aggregate: the exact mean of ``value`` (0 or more) rounded half up to two places.

    Each double is taken at its shortest decimal form and summed exactly, so
    ties such as 1.005 round the same way whatever order the rows are summed
    in; the rounded mean is then the nearest double.

    Values below 1e12 whose shortest form has at most two decimals (almost
    all readings) are summed as whole cents in two long sums (high and low
    bits, so no sum can overflow).  Of all others the whole parts and the
    fractions are summed apart, so that neither takes digits from the other.
    The division and the half-up rounding are integer arithmetic, once per
    group: in longs when the group was summed wholly in cents, else in
    decimals.  A group with a value of 1e28 or more gets its floating-point
    mean at 12 significant digits, where the order of the rows does not show.
    """
    # rint is a cheap rounding; the check below proves the candidate exact.
    cents = F.rint(value * F.lit(100.0)).try_cast("bigint")
    in_cents = (value < F.lit(CENTS_BELOW)) & ((cents / F.lit(100.0)) == value)
    cents_high = F.sum(F.when(in_cents, F.shiftright(cents, CENT_BITS)))
    cents_low = F.sum(F.when(in_cents, cents.bitwiseAND(F.lit((1 << CENT_BITS) - 1))))
    small = F.when(~in_cents & (value < WHOLE_FROM), value.try_cast(f"decimal(37,{FRACTION_DIGITS})"))
    whole = F.floor(small).cast("decimal(16,0)")
    large = F.when(~in_cents & value.between(WHOLE_FROM, EXACT_BELOW), value.try_cast("decimal(28,0)"))
    wholes = F.sum(F.coalesce(whole.cast("decimal(28,0)"), large))
    fractions = F.sum((small - whole).cast(f"decimal({FRACTION_DIGITS},{FRACTION_DIGITS})"))

    number = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,0)")
    count = F.count(value)
    n = count.cast("decimal(13,0)")
    total_cents = (number(cents_high) * F.lit(Decimal(1 << CENT_BITS))).cast("decimal(38,0)") + number(cents_low)
    odd_cents = F.pmod(total_cents, F.lit(Decimal(100)))
    whole_total = number(wholes) + number((total_cents - odd_cents) / F.lit(Decimal(100)))
    left = F.pmod(whole_total, n)
    per_reading = number((whole_total - left) / n)
    # What the whole means leave over, in units of the last fraction digit.
    units = F.lit(Decimal(10) ** FRACTION_DIGITS)
    rest = (
        (left.cast("decimal(13,0)") * units).cast("decimal(38,0)")
        + (odd_cents.cast("decimal(2,0)") * F.lit(Decimal(10) ** (FRACTION_DIGITS - 2))).cast("decimal(38,0)")
        + (F.coalesce(fractions, F.lit(Decimal(0))) * units).cast("decimal(38,0)")
    )
    # cents of the mean = floor((200 * rest + n * units) / (2 * n * units)), in exact integers
    numer = (rest * F.lit(Decimal(200))).cast("decimal(38,0)") + (n * units).cast("decimal(38,0)")
    denom = (n * F.lit(2 * Decimal(10) ** FRACTION_DIGITS)).cast("decimal(38,0)")
    mean_cents = number((numer - F.pmod(numer, denom)) / denom) + (per_reading * F.lit(Decimal(100))).cast("decimal(38,0)")
    exact = (mean_cents / F.lit(Decimal(100))).cast("double")

    # Groups summed wholly in cents (the common case) finish in long integers:
    # a - pmod(a, b) is a multiple of b and below 2**53, so dividing the two
    # as doubles is exact.  The guards run in order, so the total is formed
    # only when it cannot overflow.
    total = cents_high * F.lit(1 << CENT_BITS) + cents_low
    a = total * F.lit(2) + count
    b = count * F.lit(2)
    fast = ((a - F.pmod(a, b)) / b) / F.lit(100.0)
    all_cents = (
        wholes.isNull()
        & (cents_high < F.lit(1 << (60 - CENT_BITS)))
        & (total < F.lit(1 << 51))
        & (count < F.lit(1 << 51))
    )
    return (
        F.when(all_cents & (F.max(value) < F.lit(EXACT_BELOW)), fast)
        .when(F.max(value) < F.lit(EXACT_BELOW), exact)
        .otherwise(F.format_string("%.11e", F.avg(value)).cast("double"))
    )


def reading_count() -> Column:
    """Aggregate: readings counted, repeated rows included."""
    return F.count(F.lit(1))


def min_value(c: Column) -> Column:
    """Aggregate: the smallest value, unrounded."""
    return F.min(c)


def max_value(c: Column) -> Column:
    """Aggregate: the largest value, unrounded."""
    return F.max(c)
