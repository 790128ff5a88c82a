"""Workforce reports on the employee source: headcount, pay, history, hierarchy, identity.

"Current employees" are the latest extracted state of each ``employee_id``,
values as stored (nothing trimmed or recased unless a report says so).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import whole_years_between
from plantilla.functions.text import name_key
from plantilla.operators.hierarchy import cycles_from_walks, subtree_sizes, walk_to_top
from plantilla.operators.keys import assign_keys
from plantilla.operators.tables import update_from as update_matched
from plantilla.sources.extracts import SourceTables

BAND_DATE = "2025-01-01"
HISTORY_FIRST, HISTORY_LAST = "2023-01-31", "2024-12-31"
SNAPSHOT_AT = dt.datetime(2024, 1, 1, 1, 0, 0)


def headcount_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current headcount per department, split by recorded gender."""
    emp = SourceTables(spark, base_dir).employees
    g = F.col("gender")
    return emp.groupBy("department_id").agg(
        F.count(F.lit(1)).cast("long").alias("headcount"),
        F.sum(F.when(g == "Femenino", 1).otherwise(0)).cast("long").alias("women"),
        F.sum(F.when(g == "Masculino", 1).otherwise(0)).cast("long").alias("men"),
        F.sum(F.when(g.isin("Femenino", "Masculino"), 0).otherwise(1)).cast("long").alias("other_or_unknown"),
    )


def payroll_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current payroll per department: total, mean, lowest and highest salary."""
    emp = SourceTables(spark, base_dir).employees
    out = emp.groupBy("department_id").agg(
        F.count(F.lit(1)).cast("long").alias("employees"),
        F.sum("salary").cast("decimal(22,2)").alias("payroll"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    return out.select(
        "department_id", "employees", "payroll",
        (F.col("payroll").cast("double") / F.col("employees")).alias("mean_salary"),
        "min_salary", "max_salary",
    )


def median_salary_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median current salary per position.

    Salaries are first counted per (position, value), which combines
    map-side; the running counts then walk distinct values only, whose number
    per position is bounded by the salary band, not by the headcount.
    """
    src = SourceTables(spark, base_dir)
    values = src.employees.groupBy("position_id", "salary").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("position_id").orderBy("salary")
    total = Window.partitionBy("position_id")
    ranked = values.select(
        "position_id", "salary", "_n",
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_hi"),
        F.sum("_n").over(total).alias("_count"),
    ).withColumn("_lo", F.col("_hi") - F.col("_n"))
    # ranks k1 = ceil(n/2) and k2 = floor(n/2) + 1 (equal when n is odd)
    k1 = F.floor((F.col("_count") + 1) / 2)
    k2 = F.floor(F.col("_count") / 2) + 1
    picks = ranked.select(
        "position_id", "_count",
        F.when((F.col("_lo") < k1) & (k1 <= F.col("_hi")), F.col("salary")).alias("_v1"),
        F.when((F.col("_lo") < k2) & (k2 <= F.col("_hi")), F.col("salary")).alias("_v2"),
    )
    # a salary value covers the ranks (_lo, _hi]
    med = picks.groupBy("position_id").agg(
        F.max("_count").cast("long").alias("employees"),
        ((F.max("_v1").cast("double") + F.max("_v2").cast("double")) / 2).alias("median_salary"),
    )
    names = src.positions.select("position_id", "name")
    return med.join(names, "position_id", "left").select("position_id", "name", "employees", "median_salary")


def _employee_states(src: SourceTables) -> DataFrame:
    """Distinct employee states with the next state's extract time."""
    w = Window.partitionBy("employee_id").orderBy("extracted_at")
    return (
        src.raw("employees").dropDuplicates(["employee_id", "extracted_at"])
        .withColumn("_next", F.lead("extracted_at").over(w))
    )


def headcount_history_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount per department at each month end of 2023-2024, by the department recorded then."""
    src = SourceTables(spark, base_dir)
    states = _employee_states(src)
    first, last = F.to_date(F.lit(HISTORY_FIRST)), F.to_date(F.lit(HISTORY_LAST))
    lo = F.greatest(F.last_day(F.to_date("extracted_at")), first)
    hi = F.least(F.last_day(F.coalesce(F.to_date("_next"), last)), last)
    ends = states.filter(lo <= hi).withColumn(
        "month_end", F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")))
    ).withColumn("month_end", F.last_day("month_end"))
    at = F.col("month_end").cast("timestamp_ntz") + F.expr("interval 23 hours 59 minutes 59 seconds")
    valid = ends.filter(
        (F.col("extracted_at") <= at)
        & (F.col("_next").isNull() | (at < F.col("_next")))
        & (F.col("hire_date") <= F.col("month_end"))
    )
    return valid.groupBy("month_end", "department_id").agg(F.count(F.lit(1)).cast("long").alias("headcount"))


def salary_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded salary change with its size in percent."""
    src = SourceTables(spark, base_dir)
    w = Window.partitionBy("employee_id").orderBy("extracted_at")
    states = src.raw("employees").dropDuplicates(["employee_id", "extracted_at"]).select(
        "employee_id", "extracted_at", "salary", F.lag("salary").over(w).alias("old_salary"), F.row_number().over(w).alias("_n")
    )
    changes = states.filter((F.col("_n") > 1) & ~F.col("salary").eqNullSafe(F.col("old_salary")))
    return changes.select(
        "employee_id", F.col("extracted_at").alias("changed_at"), "old_salary", F.col("salary").alias("new_salary"),
        # A rise from nothing has no percentage.
        (F.try_divide((F.col("salary") - F.col("old_salary")).cast("double"), F.col("old_salary").cast("double")) * 100).alias("change_pct"),
    )


def department_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded move of an employee between departments."""
    src = SourceTables(spark, base_dir)
    w = Window.partitionBy("employee_id").orderBy("extracted_at")
    states = src.raw("employees").dropDuplicates(["employee_id", "extracted_at"]).select(
        "employee_id", "extracted_at", "department_id",
        F.lag("department_id").over(w).alias("from_department"), F.row_number().over(w).alias("_n"),
    )
    return states.filter((F.col("_n") > 1) & ~F.col("department_id").eqNullSafe(F.col("from_department"))).select(
        "employee_id", F.col("extracted_at").alias("changed_at"), "from_department",
        F.col("department_id").alias("to_department"),
    )


def tenure_and_age_bands(spark: SparkSession, base_dir: str, on: str = BAND_DATE) -> DataFrame:
    """Current employees by tenure band and age band on a reference date."""
    emp = SourceTables(spark, base_dir).employees
    ref = F.to_date(F.lit(on))
    t = whole_years_between("hire_date", ref)
    a = whole_years_between("birth_date", ref)
    tenure = (
        F.when(t < 1, "0-1").when(t < 3, "1-3").when(t < 5, "3-5").when(t < 10, "5-10").otherwise("10+")
    )
    age = F.when(a < 25, "<25").when(a < 35, "25-34").when(a < 45, "35-44").when(a < 55, "45-54").otherwise("55+")
    return emp.groupBy(tenure.alias("tenure_band"), age.alias("age_band")).agg(
        F.count(F.lit(1)).cast("long").alias("employees")
    )


def span_of_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct reports per named manager, and whether the manager is a current employee."""
    emp = SourceTables(spark, base_dir).employees
    reports = emp.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
    counts = reports.groupBy("manager_id").agg(F.count(F.lit(1)).cast("long").alias("direct_reports"))
    known = emp.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_k"))
    return counts.join(known, "manager_id", "left").select(
        "manager_id", "direct_reports", F.coalesce("_k", F.lit(False)).alias("manager_known")
    )


def management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current employee's manager chain to the top, flagging broken links and loops."""
    emp = SourceTables(spark, base_dir).employees.select("employee_id", "manager_id")
    return walk_to_top(emp)


def reporting_tree_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and total (indirect included) reports of each manager over complete chains."""
    emp = SourceTables(spark, base_dir).employees.select("employee_id", "manager_id")
    return subtree_sizes(walk_to_top(emp), emp)


def manager_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loops in the current manager links, one row per loop."""
    emp = SourceTables(spark, base_dir).employees.select("employee_id", "manager_id")
    return cycles_from_walks(walk_to_top(emp))


def shared_email_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone whose e-mail address another current employee has too, ignoring case and outer blanks.

    One row per address and employee, with the number of employees that hold the address.
    """
    emp = SourceTables(spark, base_dir).employees.filter(F.col("email").isNotNull())
    keyed = emp.select(F.lower(F.trim("email")).alias("email_key"), "employee_id")
    shared = keyed.groupBy("email_key").agg(F.count("*").alias("employees")).filter("employees > 1")
    return keyed.join(shared, "email_key").select("email_key", "employee_id", "employees")


def duplicate_person_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current employees who may be one person: equal birth date and equal normalised names.

    One row per member of a group of two or more; ``same_person_as`` is the group's smallest id.
    """
    emp = SourceTables(spark, base_dir).employees.select("employee_id", "birth_date", "first_name", "last_name")
    # Names repeat a lot, so each distinct one is normalised once.
    names = emp.select(F.explode(F.array("first_name", "last_name")).alias("name")).distinct()
    names = names.filter("name is not null").select("name", name_key(F.col("name")).alias("key"))
    keyed = emp.join(names.toDF("first_name", "_first"), "first_name").join(names.toDF("last_name", "_last"), "last_name")
    group = ["birth_date", "_first", "_last"]
    several = keyed.groupBy(*group).agg(F.min("employee_id").alias("same_person_as"), F.count("*").alias("employees"))
    return keyed.join(several.filter("employees > 1"), group).select("same_person_as", "employee_id", "birth_date", "employees")


def salary_band_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current employees paid outside their position's band, with the deviation."""
    src = SourceTables(spark, base_dir)
    # The planner broadcasts the position catalogue when its measured size is under the threshold.
    pos = src.positions.select("position_id", "min_salary", "max_salary")
    j = src.employees.select("employee_id", "position_id", "salary").join(pos, "position_id")
    out = j.filter((F.col("salary") < F.col("min_salary")) | (F.col("salary") > F.col("max_salary")))
    dev = F.when(F.col("salary") > F.col("max_salary"), F.col("salary") - F.col("max_salary")).otherwise(
        F.col("salary") - F.col("min_salary")
    )
    return out.select("employee_id", "position_id", "salary", "min_salary", "max_salary", dev.cast("decimal(11,2)").alias("deviation"))


def update_from(spark: SparkSession, base_dir: str, snapshot_at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """An older employee snapshot with salary and manager taken from the current state, NULLs included."""
    src = SourceTables(spark, base_dir)
    cols = [c for c in src.raw("employees").columns if c != "extracted_at"]
    target = src.as_of("employees", snapshot_at).select(cols)
    source = src.employees.select("employee_id", "salary", "manager_id")
    return update_matched(target, source, ["employee_id"], ["salary", "manager_id"]).select(cols)


def surrogate_keys(spark: SparkSession, base_dir: str, start_after: int = 0) -> DataFrame:
    """Dense surrogate keys for current employees in natural key order, after ``start_after``."""
    ids = SourceTables(spark, base_dir).raw("employees").select("employee_id").filter(F.col("employee_id").isNotNull()).distinct()
    return assign_keys(ids, ["employee_id"], "employee_sk", start=start_after).select("employee_id", "employee_sk")


def employee_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current employee: absences, latest review and training counts.

    Each source is reduced to one row per employee before the joins, so the
    joins are one-to-one on ``employee_id``.
    """
    from plantilla.sources.extracts import is_completed

    src = SourceTables(spark, base_dir)
    absences = src.spells.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("absences"), F.sum("days").alias("absence_days")
    )
    latest = src.reviews.groupBy("employee_id").agg(
        F.max_by(F.struct("review_date", "score"), F.struct("review_date", "review_id")).alias("_r")
    )
    done = is_completed()
    training = src.current("enrollments").groupBy("employee_id").agg(
        F.sum(done.cast("long")).alias("courses_completed"), F.sum((~done).cast("long")).alias("courses_open")
    )
    j = (
        src.employees.select("employee_id", "department_id", "office_code")
        .join(absences, "employee_id", "left")
        .join(latest, "employee_id", "left")
        .join(training, "employee_id", "left")
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "employee_id", "department_id", "office_code",
        F.coalesce(F.col("absences").cast("long"), zero).alias("absences"),
        F.coalesce(F.col("absence_days").cast("long"), zero).alias("absence_days"),
        F.col("_r.review_date").alias("last_review_date"),
        F.col("_r.score").alias("last_score"),
        F.coalesce(F.col("courses_completed"), zero).alias("courses_completed"),
        F.coalesce(F.col("courses_open"), zero).alias("courses_open"),
    )
