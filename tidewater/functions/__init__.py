"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen
and behave the same whether ANSI mode is on or off (the ``try_`` forms are used
wherever a malformed value must become NULL instead of failing the job).
"""

from tidewater.functions.codes import (
    decode_gender,
    decode_marital_status,
    derive_title,
    salary_bucket,
    SALARY_BANDS,
)
from tidewater.functions.dates import (
    format_date_key,
    month_key,
    month_key_prefix_filter,
    order_month,
    parse_local_timestamp,
    strict_date,
    strict_date_key,
    strict_day_first_date,
    valid_month,
)
from tidewater.functions.numbers import finite_number, lenient_int
from tidewater.functions.text import full_name, normalized_email

__all__ = [
    "SALARY_BANDS",
    "decode_gender",
    "decode_marital_status",
    "derive_title",
    "finite_number",
    "format_date_key",
    "full_name",
    "lenient_int",
    "month_key",
    "month_key_prefix_filter",
    "normalized_email",
    "order_month",
    "parse_local_timestamp",
    "salary_bucket",
    "strict_date",
    "strict_date_key",
    "strict_day_first_date",
    "valid_month",
]
