"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order states that count as sold: the order was paid for and not cancelled.
SOLD_STATUSES = ("paid", "shipped", "completed")
# Order states a clean extract may hold.
VALID_STATUSES = ("created", "paid", "shipped", "completed", "cancelled")
# Click-log event types, in funnel order.
EVENT_TYPES = ("pv", "click", "fav", "cart", "order", "pay")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(col_of(c)))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in the session's (UTC) time zone."""
    return F.to_date(col_of(c))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; null conditions do not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def zero_money(c: Column, precision: int = 26, scale: int = 2) -> Column:
    return F.coalesce(c, F.lit(0).cast(f"decimal({precision},{scale})")).cast(f"decimal({precision},{scale})")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")


def ts_lit(value) -> Column:
    """A timestamp literal from text such as '2024-03-01 00:00:00' (UTC session)."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(str(value)).cast("date")
