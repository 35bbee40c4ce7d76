"""Date parsing and reporting-period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PERIODS = ("previous_month", "previous_week", "previous_quarter", "last_week",
           "last_year_to_date", "last_year")


def strict_date(text: Column) -> Column:
    """A strict ``yyyy-MM-dd`` calendar date, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def snapshot_date(text: Column) -> Column:
    """Collection date text cut at its first space (dropping a time part), read strictly."""
    return strict_date(F.substring_index(F.trim(text), " ", 1))


def file_date(file_name: Column) -> Column:
    """The ``yyyy-MM-dd`` date at the start of a source file name."""
    return strict_date(F.substring(F.regexp_extract(file_name, r"([^/]*)$", 1), 1, 10))


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + day.month - 1 + months
    return dt.date(total // 12, total % 12 + 1, 1)


def period_bounds(period: str | None, as_of: dt.date) -> tuple[dt.date, dt.date] | None:
    """Half-open ``[start, end)`` range of a named period, or None for no filter.

    previous_month / previous_quarter / last_year are the calendar month,
    quarter and year before the one holding ``as_of``; previous_week is Monday
    to Sunday of the ISO week before; last_week and last_year_to_date are the
    trailing 7 and 365 days ending on ``as_of``.
    """
    if period == "previous_month":
        first = as_of.replace(day=1)
        return _add_months(first, -1), first
    if period == "previous_week":
        monday = as_of - dt.timedelta(days=as_of.weekday())
        return monday - dt.timedelta(days=7), monday
    if period == "previous_quarter":
        first = dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
        return _add_months(first, -3), first
    if period == "last_week":
        return as_of - dt.timedelta(days=6), as_of + dt.timedelta(days=1)
    if period == "last_year_to_date":
        return as_of - dt.timedelta(days=364), as_of + dt.timedelta(days=1)
    if period == "last_year":
        return dt.date(as_of.year - 1, 1, 1), dt.date(as_of.year, 1, 1)
    return None


def period_start_end(period: Column, as_of: dt.date) -> tuple[Column, Column]:
    """Column forms of :func:`period_bounds` for a per-row period name (NULL means open)."""
    start = end = None
    for name in PERIODS:
        lo, hi = period_bounds(name, as_of)
        cond = period == name
        start = F.when(cond, F.lit(lo)) if start is None else start.when(cond, F.lit(lo))
        end = F.when(cond, F.lit(hi)) if end is None else end.when(cond, F.lit(hi))
    return start, end


def in_range(day: Column, start: Column, end: Column) -> Column:
    """``start <= day < end`` where a NULL bound is open."""
    return (start.isNull() | (day >= start)) & (end.isNull() | (day < end))


def to_date_param(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
