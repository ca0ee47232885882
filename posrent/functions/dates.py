"""Date and time expressions.

Lease arithmetic counts calendar-month boundaries crossed (31 Jan to 1 Feb is
one month) and shifts dates by whole months with the day clamped to the month's
end (31 Mar minus one month is 28 Feb).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from posrent.defaults import SYNC_HOUR


def ts_literal(value: datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_literal(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, date) else str(value)
    return F.expr(f"DATE '{text}'")


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def as_date(value: datetime | date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.fromisoformat(str(value)).date()


def sync_time(day: date | datetime | str) -> datetime:
    """The nightly sync time (22:00) of ``day``."""
    d = as_date(day)
    return datetime(d.year, d.month, d.day, SYNC_HOUR)


def month_boundaries(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (an integer)."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_months(d: Column, months: Column | int) -> Column:
    """``d`` moved by whole months, the day clamped to the target month's end."""
    return F.add_months(d, months if isinstance(months, Column) else F.lit(months))


def yymmdd(d: date | datetime) -> str:
    """Two-digit-year posting text for a day, as stored in ``payments.post_date``."""
    return as_date(d).strftime("%y%m%d")


def add_months_py(d: date | datetime, months: int) -> datetime:
    """Python counterpart of :func:`shift_months` for run parameters."""
    t = as_datetime(d)
    total = t.year * 12 + (t.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - timedelta(days=1)).day
    return t.replace(year=year, month=month, day=min(t.day, last))


def previous_month(as_of: date | datetime) -> tuple[date, date]:
    """First and last day of the calendar month before ``as_of``."""
    d = as_date(as_of)
    first_this = d.replace(day=1)
    last_prev = first_this - timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def days_in_range(start: date | datetime | str, end: date | datetime | str) -> list[date]:
    a, b = as_date(start), as_date(end)
    return [a + timedelta(days=i) for i in range((b - a).days + 1)]


def report_days(first_month: date | str, last_month: date | str, advance_days: int = 2) -> list[date]:
    """The report day (``advance_days`` before the month's last day) of each month in the range."""
    a, b = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    out = []
    while a <= b:
        nxt = (a.replace(day=28) + timedelta(days=4)).replace(day=1)
        out.append(nxt - timedelta(days=1 + advance_days))
        a = nxt
    return out


def within_days(c: Column, first: date | datetime | str, last: date | datetime | str) -> Column:
    """``date(c)`` in ``first``..``last``, written as a half-open timestamp range.

    Comparing the raw timestamp with literals (rather than casting every row
    to a date) lets the filter reach the Parquet scan and skip row groups.
    """
    start = as_date(first)
    stop = as_date(last) + timedelta(days=1)
    return (c >= ts_literal(f"{start.isoformat()} 00:00:00")) & (c < ts_literal(f"{stop.isoformat()} 00:00:00"))
