"""Date, day-key and month-key expressions.

Day keys are ``yyyyMMdd`` and month keys ``yyyyMM``. Keys are built from calendar
fields of zone-less values, so the session time zone never shifts them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_MDY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_month(month: str | int) -> str:
    """Check that ``month`` is six digits naming a real calendar month; return it as text."""
    text = str(month)
    if not re.fullmatch(r"[0-9]{6}", text) or not 1 <= int(text[4:]) <= 12 or int(text[:4]) < 1:
        raise ValueError(f"month must be yyyyMM naming a real month, got {month!r}")
    return text


def month_key(day_key: Column | str) -> Column:
    """First six characters of a day key as text (``yyyyMM`` for 8-digit keys)."""
    return F.substring(_c(day_key).cast("string"), 1, 6)


def order_month(day_key: Column | str) -> Column:
    """Integer month ``yyyyMM`` of an integer day key (the key divided by 100)."""
    return F.floor(_c(day_key) / 100).cast("int")


def month_key_prefix_filter(day_key: Column | str, month: str) -> Column:
    """True where the decimal text of the integer ``day_key`` starts with ``month``.

    Written as a disjunction of integer ranges (one per possible key length) so the
    predicate is exact for any int and still reaches the Parquet scan as pushed
    range filters, unlike a ``substring`` test.
    """
    c = _c(day_key)
    base = int(valid_month(month))
    cond = c == base
    for extra in range(1, 5):
        lo = base * 10 ** extra
        hi = lo + 10 ** extra - 1
        if lo > 2**31 - 1:
            break
        cond = cond | c.between(lo, min(hi, 2**31 - 1))
    return cond


def strict_date(col: Column | str) -> Column:
    """Date read strictly as ``MM/dd/yyyy``: two-digit month and day, four-digit year.

    The calendar fields are taken apart with a regular expression and rebuilt with
    ``try_make_timestamp_ntz``, so impossible dates (02/30) give NULL under ANSI
    mode too, and no time zone is involved.
    """
    c = _c(col)
    month, day, year = (F.regexp_extract(c, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", i).try_cast("int")
                        for i in (1, 2, 3))
    zero = F.lit(0)
    return F.when(c.rlike(STRICT_MDY_PATTERN),
                  F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"))


def strict_day_first_date(col: Column | str) -> Column:
    """Date read strictly as ``dd/MM/yyyy`` (two-digit day and month, four-digit year), else NULL."""
    c = _c(col)
    day, month, year = (F.regexp_extract(c, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", i).try_cast("int")
                        for i in (1, 2, 3))
    zero = F.lit(0)
    return F.when(c.rlike(STRICT_MDY_PATTERN),
                  F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"))


def strict_date_key(col: Column | str) -> Column:
    """Strict ``MM/dd/yyyy`` text turned into a ``yyyyMMdd`` day key, NULL if unreadable."""
    return F.date_format(strict_date(col), "yyyyMMdd")


def format_date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` text of a date or timestamp."""
    return F.date_format(_c(ts), "yyyyMMdd")


LOCAL_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def parse_local_timestamp(col: Column | str) -> Column:
    """Zone-less timestamp read from ``yyyy-MM-dd HH:mm:ss`` text; NULL when it does not parse.

    Built from the calendar fields, so daylight-saving gaps of the session time zone
    cannot move a wall-clock time, and invalid fields give NULL with ANSI on or off.
    """
    c = _c(col)
    parts = [F.regexp_extract(c, LOCAL_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(c.rlike(LOCAL_TIME_PATTERN), F.try_make_timestamp_ntz(*parts))
