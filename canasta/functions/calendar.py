"""Calendar buckets: ISO weeks, months and Spanish weekday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names shown in reports, Monday first (day_order 0 to 6).
WEEKDAY_NAMES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]


def day_order(date: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(date)


def weekday_name(date: Column) -> Column:
    """Spanish weekday name, Lunes to Domingo."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(date) + 1)


def iso_year(date: Column) -> Column:
    """ISO week-numbering year (2013-12-30 belongs to 2014)."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(date).cast("int")


def period_start(date: Column, grain: str) -> Column:
    """The first day of the period holding ``date``: the date itself,
    the Monday of its ISO week, or the first of its month."""
    if grain in ("dia", "day", "daily"):
        return date
    if grain in ("semana", "week", "weekly"):
        return F.trunc(date, "week")
    if grain in ("mes", "month", "monthly"):
        return F.trunc(date, "month")
    raise ValueError(f"unknown grain {grain!r}")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
