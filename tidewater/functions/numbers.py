"""Lenient readers for numbers kept as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and optionally a dot with or without digits after it.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# A finite decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_int(col: Column | str) -> Column:
    """Integer part of trimmed numeric text; NULL for anything else.

    '34' gives 34, '1.5' and '1.' give 1, while '28-35', '', '.5' and NULL give NULL. The
    fraction is cut off, never rounded, and values outside the int range give NULL.
    """
    t = F.trim(_c(col))
    digits = F.regexp_extract(t, INTEGER_PART_PATTERN, 1)
    return F.when(t.rlike(INTEGER_PART_PATTERN), digits.try_cast("int"))


def finite_number(col: Column | str) -> Column:
    """Trimmed text read as a double when it is a finite decimal number, else NULL.

    '0.5' and ' 2 ' parse; '', 'x', '1e3', 'NaN', numbers beyond a double's range and NULL do not.
    """
    t = F.trim(_c(col))
    number = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
