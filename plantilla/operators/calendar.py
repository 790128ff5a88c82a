"""The calendar (date) dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.dates import iso_weekday, padded_name

CALENDAR_COLUMNS = [
    "date", "day", "month", "year", "month_name", "quarter", "iso_weekday", "day_name", "is_weekend",
]


def calendar_rows(dates: DataFrame, pad: bool = True) -> DataFrame:
    """Calendar attributes for a one-column frame of dates named ``date``.

    Month and day names are English and blank-padded to 9 characters; the
    weekday is ISO (Monday 1); weekends are days 6 and 7.
    """
    d = F.col("date")
    month_name = padded_name(d, "MMMM") if pad else F.date_format(d, "MMMM")
    day_name = padded_name(d, "EEEE") if pad else F.date_format(d, "EEEE")
    return dates.select(
        d,
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        month_name.alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        iso_weekday(d).alias("iso_weekday"),
        day_name.alias("day_name"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"),
    )


def calendar(
    spark: SparkSession,
    start: dt.date | None,
    end: dt.date | None,
    existing: DataFrame | None = None,
    pad: bool = True,
) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive that ``existing`` does not hold yet.

    A reversed range raises; a missing bound adds nothing.  The days come from
    ``spark.range``, so the work is split across tasks like any other scan.
    """
    if start is None or end is None:
        base = spark.range(0).select(F.lit(None).cast("date").alias("date"))
        return calendar_rows(base, pad)
    if end < start:
        raise ValueError(f"calendar end {end} is before start {start}")
    n = (end - start).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    if existing is not None:
        days = days.join(existing.select("date"), "date", "left_anti")
    return calendar_rows(days, pad)
