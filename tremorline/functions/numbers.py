"""Numeric parsing and arithmetic helpers that return null instead of raising errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_extract, when

from tremorline.functions import as_column

_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def decimal_number(text: Column | str) -> Column:
    """Parse digits with an optional sign, decimal point, exponent and padding as a finite double, or return null.

    A plain cast would also accept ``5d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    number = regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    # Modulo infinity preserves finite values and turns an overflow into NaN. A comparison would parse the text twice.
    return nanvl(number % math.inf, lit(None))


def whole_number(text: Column | str) -> Column:
    """Parse a decimal number and truncate it to a long; return null on invalid input or overflow."""
    return decimal_number(text).try_cast("long")


def relative_change(after: Column | str, before: Column | str) -> Column:
    """Return ``after / before - 1`` if both values are positive, otherwise null."""
    after = as_column(after)
    before = as_column(before)
    return when((after > 0) & (before > 0), after / before - 1)


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
