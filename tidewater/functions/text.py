"""Text expressions for names and contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """First, middle and last name joined by single spaces.

    ``concat`` yields NULL as soon as one part is NULL, which is the wanted rule: a
    missing middle name makes the whole name unknown. An empty middle name keeps
    two spaces in a row. Names are not trimmed.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(middle) if isinstance(middle, str) else middle, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def normalized_email(col: Column | str) -> Column:
    """E-mail address trimmed of white space and lower-cased; NULL when nothing is left."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)
