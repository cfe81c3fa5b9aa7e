"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"


def parse_day_month_year(c: Column, pivot: int = 70) -> Column:
    """Text ``d/m/yy`` as a date; two-digit years below ``pivot`` are 2000s, others 1900s.

    Invalid text or impossible dates give NULL.
    """
    t = F.trim(c)
    day = F.regexp_extract(t, DAY_MONTH_YEAR, 1)
    month = F.regexp_extract(t, DAY_MONTH_YEAR, 2)
    yy = F.regexp_extract(t, DAY_MONTH_YEAR, 3)
    year = F.when(yy.cast("int") < pivot, yy.cast("int") + 2000).otherwise(yy.cast("int") + 1900)
    iso = F.concat_ws("-", year.cast("string"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(DAY_MONTH_YEAR), iso.try_cast("date"))


def weekday_number(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(d) - 1


def weekday_name(d: Column) -> Column:
    """Full English weekday name, capital initial, no padding."""
    return F.date_format(d, "EEEE")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)


def has_iso_week_53(year: Column) -> Column:
    """True when the calendar year has an ISO week 53 (28 December falls in it)."""
    return F.weekofyear(F.make_date(year, F.lit(12), F.lit(28))) == 53
