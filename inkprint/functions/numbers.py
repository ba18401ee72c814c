"""Numeric parsing, safe division and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_number(field: Column) -> Column:
    """Parse a finite ASCII decimal as a double, returning null for anything else.

    A plain cast is too lenient: it also accepts ``NaN``, ``inf``, ``1f`` and hexadecimal floats.
    """
    text = field.cast("string")
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, first removing accumulated floating-point error that could affect ties."""
    return F.round(F.round(value, decimals + 9), decimals)
