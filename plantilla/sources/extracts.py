"""Readers for extract logs and the "state as of" views built on them.

A record's state as of time t is its row from the latest extract at or before
t.  Rows equal in key and ``extracted_at`` are re-sent copies and count once.
All views here are lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import inclusive_days
from plantilla.operators.erasure import without_personal_values
from plantilla.sources.schemas import EXTRACT_LOGS, SOURCE_KEYS, SOURCE_SCHEMAS


def source_path(base_dir: str, name: str, layout: str = "tables") -> str:
    """Where a table lives: ``<base>/<name>.parquet`` for tables, ``<base>/<name>/*`` for a landing folder
    holding one sub-folder per extract."""
    base = base_dir.rstrip("/")
    if layout == "tables":
        return f"{base}/{name}.parquet"
    if layout == "landing":
        return f"{base}/{name}/*"
    raise ValueError(f"unknown layout {layout!r}")


def read_source(spark: SparkSession, base_dir: str, name: str, layout: str = "tables") -> DataFrame:
    """Read one source table with its declared schema, in declared column order.

    A column stored with an incompatible type fails the read instead of being
    silently reinterpreted.
    """
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(base_dir, name, layout)).select(schema.fieldNames())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats (rows equal in every column)."""
    return df.dropDuplicates()


def latest_state(
    df: DataFrame,
    key: list[str],
    as_of: dt.datetime | Column | None = None,
    ts: str = "extracted_at",
) -> DataFrame:
    """One row per key: the row with the greatest ``ts`` at or before ``as_of``.

    The window is partitioned by the record key, whose row count is bounded by
    the number of extracts, so no partition grows with a hot foreign key.
    """
    if as_of is not None:
        bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
        df = df.filter(F.col(ts) <= bound)
    w = Window.partitionBy(*key).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def valid_spells(absences: DataFrame) -> DataFrame:
    """Absences with both dates present and end >= start, with inclusive ``days``."""
    return absences.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    ).withColumn("days", inclusive_days("start_date", "end_date"))


def is_completed(status: str = "status") -> Column:
    """An enrollment is completed when its trimmed, lower-cased status is 'completada'."""
    return F.coalesce(F.lower(F.trim(F.col(status))) == F.lit("completada"), F.lit(False))


class SourceTables:
    """Typed access to the eight source tables under ``base_dir`` and their current states.

    Personal values of the people in ``erased``, if given, are read as NULL.
    """

    def __init__(self, spark: SparkSession, base_dir: str, layout: str = "tables", erased: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.layout = layout
        self.erased = erased

    def raw(self, name: str) -> DataFrame:
        return without_personal_values(read_source(self.spark, self.base_dir, name, self.layout), self.erased)

    def current(self, name: str) -> DataFrame:
        """Latest extracted state per record; plain tables are returned as they are."""
        df = self.raw(name)
        if name not in EXTRACT_LOGS:
            return df
        return latest_state(df, SOURCE_KEYS[name])

    def as_of(self, name: str, when: dt.datetime) -> DataFrame:
        return latest_state(self.raw(name), SOURCE_KEYS[name], as_of=when)

    @cached_property
    def employees(self) -> DataFrame:
        return self.current("employees")

    @cached_property
    def absences(self) -> DataFrame:
        return self.current("absences")

    @cached_property
    def spells(self) -> DataFrame:
        """Current absences with valid dates and their inclusive day count."""
        return valid_spells(self.absences)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.current("reviews")

    @cached_property
    def valid_reviews(self) -> DataFrame:
        return self.reviews.filter(F.col("score").between(1, 5))

    @cached_property
    def enrollments(self) -> DataFrame:
        return self.current("enrollments").withColumn("completed", is_completed())

    @cached_property
    def courses(self) -> DataFrame:
        return self.raw("courses")

    @cached_property
    def positions(self) -> DataFrame:
        return self.raw("positions")

    def extract_times(self, tables: tuple[str, ...] = EXTRACT_LOGS) -> list[dt.datetime]:
        """Distinct extract times over the given logs, ascending.

        The result has one value per extract run, so its size follows the
        extract schedule, not the data volume.
        """
        frames = [self.raw(t).select("extracted_at") for t in tables]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        rows = union.filter(F.col("extracted_at").isNotNull()).distinct().orderBy("extracted_at").collect()
        return [r[0] for r in rows]
