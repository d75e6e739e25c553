"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fill value for missing product attributes.
OTHERS = "Others"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: str | Column) -> Column:
    """True where text reads as ``null`` ignoring case and trailing blanks.

    ``'NULL'``, ``'Null '`` and ``'null'`` match; ``' null'``, ``'nul'``, ``''``
    and SQL NULL do not. Never NULL itself, so it can be OR-ed safely.
    """
    return F.coalesce(F.lower(F.rtrim(col(c))) == F.lit("null"), F.lit(False))


def is_missing(c: str | Column) -> Column:
    """SQL NULL or the sentinel text."""
    return col(c).isNull() | is_sentinel(c)


def repaired(c: str, value: str = OTHERS) -> Column:
    """Replace a missing value with ``value``; keep every other value exactly."""
    return F.when(is_missing(c), F.lit(value)).otherwise(F.col(c)).alias(c)


def any_true(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(col(end), col(start))


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero; NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, F.call_function("div", num.cast("bigint"), den.cast("bigint")))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pct_of(part: Column, total: Column, scale: int = 2) -> Column:
    """Percentage ``100 * part / total`` rounded half up; NULL for a zero total."""
    return F.round(ratio(part.cast("double") * F.lit(100.0), total), scale)


def mean_of(total: Column, count: Column) -> Column:
    """Fractional mean from an exact total and a count of non-NULL values."""
    return ratio(total, count)


def year_month(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def month_name(month_no: Column) -> Column:
    """Full English month name ('January' ... 'December') of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month_no, F.lit(1)), "MMMM")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
