"""Date expressions: inclusive durations, ISO weekdays, calendar names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inclusive_days(start: str | Column, end: str | Column) -> Column:
    """Days from start to end counting both ends; NULL if either is NULL."""
    return (F.datediff(_c(end), _c(start)) + F.lit(1)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return (F.weekday(_c(d)) + F.lit(1)).cast("int")


def padded_name(d: str | Column, pattern: str, width: int = 9) -> Column:
    """English month or day name, blank-padded to ``width`` characters."""
    return F.rpad(F.date_format(_c(d), pattern), width, " ")


# Monday 1970-01-05 anchors weekday arithmetic; unix_date counts days from 1970-01-01.
_MONDAY_EPOCH_OFFSET = 4


def weekdays_through(d: str | Column) -> Column:
    """Number of Monday-to-Friday days from an anchor Monday through ``d``.

    weekdays_through(e) - weekdays_through(s - 1) counts the working days of
    [s, e] with pure arithmetic, without exploding the interval into days.
    """
    k = F.unix_date(_c(d)) - F.lit(_MONDAY_EPOCH_OFFSET)
    weeks = F.floor(k / 7)
    rem = k - weeks * 7
    return (weeks * 5 + F.least(rem + 1, F.lit(5))).cast("long")


def weekdays_between(start: str | Column, end: str | Column) -> Column:
    """Working days (ISO weekday 1 to 5) in the inclusive range [start, end]."""
    return weekdays_through(end) - weekdays_through(F.date_sub(_c(start), 1))


def whole_years_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole years elapsed; a year counts on its anniversary."""
    e, l_ = _c(earlier), _c(later)
    before_anniversary = (F.month(l_) < F.month(e)) | (
        (F.month(l_) == F.month(e)) & (F.dayofmonth(l_) < F.dayofmonth(e))
    )
    return (F.year(l_) - F.year(e) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
