"""Calendar jobs: the date dimension and its extension to the source dates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.calendar import calendar, calendar_rows
from plantilla.operators.store import TableStore, fresh_store_root
from plantilla.plans.warehouse import CALENDAR_END, CALENDAR_START, Warehouse
from plantilla.sources.extracts import SourceTables

# (table, date column) pairs the calendar must cover.
SOURCE_DATES = [
    ("absences", "start_date"), ("absences", "end_date"), ("reviews", "review_date"),
    ("enrollments", "completed_on"), ("courses", "start_date"), ("courses", "end_date"),
]


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The warehouse's base calendar."""
    return calendar(spark, start, end)


def source_date_bounds(src: SourceTables) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest non-NULL date over the source date columns (one aggregate pass per column)."""
    frames = [src.raw(t).select(F.col(c).alias("d")) for t, c in SOURCE_DATES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    row = union.agg(F.min("d"), F.max("d")).first()
    return row[0], row[1]


def calendar_for_sources(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The stored date dimension, extended to cover every source date, from the earliest to the latest of these."""
    lo, hi = source_date_bounds(SourceTables(spark, base_dir))
    wh = Warehouse(spark, base_dir, root)
    if not wh.store.exists("dim_date"):
        wh.store.append("dim_date", calendar_dimension(spark))
    if lo is None:
        return wh.dim_date().limit(0)
    missing = calendar(spark, lo, hi, existing=wh.dim_date())
    if not missing.isEmpty():
        wh.store.append("dim_date", missing)
    return wh.dim_date().filter(F.col("date").between(F.lit(lo), F.lit(hi)))


# Dates that a run's extracts bring, by table.
RUN_DATES = {"absences": ["start_date", "end_date"], "reviews": ["review_date"], "enrollments": ["completed_on"]}


def calendar_extend(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The stored date dimension after every extract has added the days it was the first to need.

    An extract needs all days from the earliest to the latest date among its rows.  ``added_at``
    tells which extract added a day.  Stored days stay as they are, so a second call adds nothing.
    """
    src = SourceTables(spark, base_dir)
    dates = [src.raw(t).select("extracted_at", F.explode(F.array(*columns)).alias("day")) for t, columns in RUN_DATES.items()]
    spans = reduce(DataFrame.unionByName, dates).groupBy("extracted_at").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    needed = spans.filter("lo is not null and extracted_at is not null").select("extracted_at", F.explode(F.sequence("lo", "hi")).alias("date"))
    first = needed.groupBy("date").agg(F.min("extracted_at").alias("added_at"))
    store = TableStore(spark, root or fresh_store_root(spark, "calendar"))
    days = calendar_rows(first.select("date")).join(first, "date")
    missing = days.join(store.read("dim_date", days.schema).select("date"), "date", "left_anti")
    if not missing.isEmpty():
        store.append("dim_date", missing)
    return store.read("dim_date", days.schema)
