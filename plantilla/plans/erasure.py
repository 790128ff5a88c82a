"""Erasure of former employees' personal data from a warehouse."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.erasure import ERASED_PEOPLE, erased_people, marked_personal, personal_rows, without_personal_values
from plantilla.operators.keys import assign_keys
from plantilla.operators.store import TableStore, bucket
from plantilla.plans.history import mirror, record_mirror
from plantilla.plans.kpis import leaving_days
from plantilla.plans.warehouse import EMPLOYEE, EMPLOYEE_ORDER, Warehouse, counts, dimension_columns, dimension_history
from plantilla.sources.extracts import SourceTables, latest_state
from plantilla.sources.schemas import SOURCE_KEYS

LEFT_BEFORE = dt.date(2024, 1, 1)
MIRRORS = ("employees", "absences", "reviews", "enrollments")


def erase_former_employees(
    spark: SparkSession, base_dir: str, root: str | None = None, target: str | None = None, left_before: dt.date = LEFT_BEFORE
) -> DataFrame:
    """Write a warehouse in which people who left before ``left_before`` have no personal values, in no version.

    The employee dimension and the four mirrors are carried over from the warehouse in ``root``, or built from
    the extracts without one, into the new folder ``target``.  No value to be erased is ever written there,
    and later refreshes of ``target`` read these people's values as NULL.  Facts hold no personal values and are
    loaded again by the next refresh.  ``root`` stays as it is: whoever owns it deletes it once readers have
    moved.  One row per person and table with the number of rows that held a value.
    """
    src = SourceTables(spark, base_dir)
    new = Warehouse(spark, base_dir, target)
    if new.store.commits():
        raise ValueError("target already holds a warehouse, whose older files would keep the values")
    people = leaving_days(spark, base_dir, src.employees).filter(F.col("last_day") < F.lit(left_before)).select("employee_id")
    known = erased_people(TableStore(spark, root)) if root else None
    new.store.replace(ERASED_PEOPLE, people if known is None else people.union(known).distinct())
    people = erased_people(new.store)
    found = [_carry_dimension(new, src, people, root).withColumn("table_name", F.lit(EMPLOYEE.name))]
    for table in MIRRORS:
        rows = mirror(spark, base_dir, table, root) if root else src.current(table)
        path = new.store.write(table, without_personal_values(rows, people), bucket(SOURCE_KEYS[table]))
        record_mirror(new.store, table, path, None, src.extract_times((table,)))
        marked = marked_personal(rows) if root else latest_state(marked_personal(src.raw(table)), SOURCE_KEYS[table])
        found.append(personal_rows(marked, people).withColumn("table_name", F.lit(f"{table}_current")))
    new.store.commit()
    return reduce(DataFrame.unionByName, found).select("employee_id", "table_name", "rows")


def _carry_dimension(new: Warehouse, src: SourceTables, people: DataFrame, root: str | None) -> DataFrame:
    """Write the employee dimension to ``new`` without values of ``people``; returns how many rows held some."""
    name, top = EMPLOYEE.name, None
    if root:
        old = Warehouse(src.spark, src.base_dir, root)
        old.refresh_all(steps=(name,))
        rows, runs, top = old.dimension(name), sorted(old.finished(name)), old.store.top_key(name)
        erased = without_personal_values(rows, people)
    else:
        rows, runs = dimension_history(src, name, with_keys=False), src.extract_times()
        erased = without_personal_values(rows, people).drop(EMPLOYEE.surrogate_key)
        erased = assign_keys(erased, ["valid_from", "employee_id"], EMPLOYEE.surrogate_key, ordered=False)
    path = new.store.write(name, erased.select(dimension_columns(EMPLOYEE, EMPLOYEE_ORDER)), bucket(["employee_id"]))
    written = src.spark.read.parquet(path)
    new.record_runs(name, "replace", path, runs, counts(written, "valid_from"), counts(written, "valid_to"), top)
    return personal_rows(marked_personal(rows), people)
