"""Erasure of personal values, and the memory of whom it concerns.

A warehouse that erased people keeps their ids in a table of its own.  Whatever it reads from the
sources later passes through ``without_personal_values``, so a refresh can't bring a value back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plantilla.operators.store import TableStore

PERSONAL_COLUMNS = ("first_name", "last_name", "birth_date", "email", "phone", "comments")
ERASED_PEOPLE = "erased_people"
PEOPLE = StructType([StructField("employee_id", StringType())])


def personal_columns(rows: DataFrame) -> list[str]:
    """Columns of ``rows`` with personal values of the employee that each row is about."""
    return [c for c in PERSONAL_COLUMNS if c in rows.columns and "employee_id" in rows.columns]


def without_personal_values(rows: DataFrame, people: DataFrame | None) -> DataFrame:
    """``rows`` with the personal values of ``people`` set to NULL; their ids must match exactly."""
    personal = personal_columns(rows)
    if people is None or not personal:
        return rows
    marked = rows.join(people.select("employee_id", F.lit(True).alias("_erased")), "employee_id", "left")
    return marked.select([F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns])


def marked_personal(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_personal``: whether they hold a personal value.  Further steps need not carry the values."""
    known: Column = reduce(Column.__or__, [F.col(c).isNotNull() for c in personal_columns(rows)])
    return rows.withColumn("_personal", known)


def personal_rows(marked: DataFrame, people: DataFrame) -> DataFrame:
    """Number of ``marked`` rows per person among ``people`` that hold a personal value."""
    return marked.filter("_personal").join(people, "employee_id", "left_semi").groupBy("employee_id").agg(F.count("*").alias("rows"))


def erased_people(store: TableStore) -> DataFrame | None:
    """Ids of everyone erased from the warehouse in ``store``; None if there is nobody."""
    return store.read(ERASED_PEOPLE, PEOPLE) if store.exists(ERASED_PEOPLE) else None
