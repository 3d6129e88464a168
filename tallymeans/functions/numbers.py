"""Helpers for parsing and comparing doubles, with NaN and infinities handled explicitly.

Spark orders NaN above every number, so a plain ``x > 0`` is true for NaN.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point and exponent. The quantifiers are possessive,
# so a very long field is matched or rejected in linear time.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
PADDED_DECIMAL_PATTERN = rf" *+{DECIMAL_PATTERN} *+"

# Differences up to this size are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-9


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that the value is greater than 0 and not NaN."""
    return (value > 0) & ~F.isnan(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of 0 with exactly 0."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, returning null if the divisor is 0."""
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))


def mean_or_nan(value: Column) -> Column:
    """Aggregate non-null values to their mean, or NaN if there are none or any is NaN."""
    return F.coalesce(F.avg(value), F.lit(math.nan))


def sql_double(value: float) -> str:
    """Format a double as a lossless SQL expression, including NaN and infinities."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal with a single ``expr`` call, regardless of length."""
    return F.expr(f"array({', '.join(map(sql_double, values))})").cast("array<double>")
