"""Exact rounding helpers.

Spark's ``round`` rounds half up on the decimal expansion and ``bround`` rounds
half to even on it; neither equals rounding the *exact binary value* of a double
to one decimal with exact ties going to the even digit. ``round_half_even_binary``
does that with exact double arithmetic: ``16x`` and ``4x`` are exact scalings, so
the sign of ``(16x - (2n + 1)) + 4x`` is the sign of ``20x - (2n + 1)``, i.e. of
``x - (n + 0.5) / 10`` with no rounding error.

Means of one-decimal values are computed from integer sums of tenths, which is
exact and independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_binary(x: Column) -> Column:
    """Round a double to one decimal by its exact binary value, exact ties to even."""
    n = F.floor(x * F.lit(10.0))
    e = (x * F.lit(16.0) - (n * 2 + 1)) + x * F.lit(4.0)
    rounded = (
        F.when(e > 0, n + 1)
        .when(e < 0, n)
        .otherwise(F.when(n % 2 == 0, n).otherwise(n + 1))
    )
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(
        rounded.cast("double") / F.lit(10.0)
    )


def tenths(decimal_one_place: Column) -> Column:
    """Unscaled integer value of a one-decimal number (12.3 -> 123)."""
    return (decimal_one_place.cast("decimal(20,1)") * 10).cast("long")


def rounded_mean_of_tenths(sum_tenths: Column, n: Column) -> Column:
    """Exact mean of one-decimal values, rounded half away from zero to one decimal.

    ``sum_tenths`` is the integer sum of the values in tenths and ``n`` their
    count; the result is NULL when ``n`` is 0.
    """
    magnitude = F.abs(sum_tenths) * 2 + n
    # integer quotient: the numerator is an exact multiple of the divisor
    q = ((magnitude - magnitude % (n * 2)) / (n * 2)).cast("long")
    signed = F.when(sum_tenths < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast("double") / F.lit(10.0))


def mean_of_tenths(sum_tenths: Column, n: Column) -> Column:
    """Unrounded mean of one-decimal values from their integer sum of tenths."""
    return F.when(n > 0, sum_tenths.cast("double") / (n.cast("double") * F.lit(10.0)))


def format_one_decimal(x: Column) -> Column:
    """Text of a number with one decimal, rounded from its exact binary value
    with ties to even, without thousands separators."""
    return F.regexp_replace(F.format_number(round_half_even_binary(x.cast("double")), 1), ",", "")
