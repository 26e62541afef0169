"""Decoders for the customer and employee code columns.

The label rules follow the sales aggregate: gender ignores case, marital status does
not, and the customer title compares both codes exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary bands of the customer dimension, checked in this order; the first band whose
# inclusive range holds the income wins, so exactly 200000 is High. Anything else,
# NULL income included, falls into the default band.
SALARY_BANDS: tuple[tuple[str, int, int], ...] = (
    ("High Salary", 200000, 300000),
    ("Medium Salary", 100000, 200000),
)
DEFAULT_SALARY_BAND = "Low Salary"

# Customer titles by (MaritalStatus, Gender), compared exactly.
TITLES: tuple[tuple[str, str, str], ...] = (
    ("S", "M", "Master"),
    ("S", "F", "Miss"),
    ("M", "M", "Mr"),
    ("M", "F", "Mrs"),
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_gender(col: Column | str) -> Column:
    """'Male' for m/M, 'Female' for f/F, otherwise 'Undefined' (NULL, 'X', ' F')."""
    up = F.upper(_c(col))
    return (F.when(up == "M", "Male").when(up == "F", "Female").otherwise("Undefined"))


def decode_marital_status(col: Column | str) -> Column:
    """'Single' for exactly 'S', 'Married' for exactly 'M', otherwise 'Undefined'."""
    c = _c(col)
    return F.when(c == "S", "Single").when(c == "M", "Married").otherwise("Undefined")


def derive_title(marital: Column | str, gender: Column | str) -> Column:
    """Title from the exact (marital, gender) codes; NULL for any other pair."""
    m, g = _c(marital), _c(gender)
    expr = None
    for m_code, g_code, title in TITLES:
        cond = (m == m_code) & (g == g_code)
        expr = F.when(cond, title) if expr is None else expr.when(cond, title)
    return expr


def salary_bucket(income: Column | str,
                  bands: Sequence[tuple[str, int, int]] = SALARY_BANDS,
                  default: str = DEFAULT_SALARY_BAND) -> Column:
    """Salary band of an income: the first inclusive range that holds it, else ``default``."""
    c = _c(income)
    expr = None
    for label, lo, hi in bands:
        cond = c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)
