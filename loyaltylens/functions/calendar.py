"""Calendar rules of the loyalty programme.

- Ages count calendar-year boundaries, not birthdays: year(as_of) - year(birth).
- Weeks start on Monday; day numbers run 0 (Sunday) to 6 (Saturday).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def ts_ntz_lit(ts: dt.datetime) -> Column:
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def year_boundaries(start: Column, end: Column) -> Column:
    """Whole years between two dates counted as calendar-year boundaries crossed."""
    return (F.year(end) - F.year(start)).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` (negative when ``start`` is later)."""
    return F.datediff(end, start).cast("int")


def generation(age: Column) -> Column:
    """Gen Z below 26, Millennial below 41, Gen X below 56, otherwise (and for unknown age) Boomer."""
    return (
        F.when(age < 26, "Gen Z")
        .when(age < 41, "Millennial")
        .when(age < 56, "Gen X")
        .otherwise("Boomer")
    )


def day_of_week_sunday0(d: Column) -> Column:
    return (F.dayofweek(d) - 1).cast("int")


def week_start_monday(d: Column) -> Column:
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
