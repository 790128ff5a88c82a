"""Absence reports: absenteeism, episodes, overlaps and related KPIs.

Common ground: "absences" are the current state of each absence record
(latest extract per ``absence_id``) with both dates present and end not
before start; ``days`` counts both ends.  Reports that need a department or
office join the current employee state by exact ``employee_id`` and drop
absences without a match.

Spells are first reduced to the employee grain (per employee, month, year
or type) and only then joined to employees, so a member holding a large
share of all absences is combined map-side instead of being shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import inclusive_days, weekdays_between
from plantilla.functions.text import nfc_lower_trim
from plantilla.operators.facts import as_of_version
from plantilla.operators.intervals import merge_spells, month_series, overlap_counts, split_by_month, split_by_year
from plantilla.plans import warehouse as W
from plantilla.sources.extracts import SourceTables

# Normalised absence types and the report column each one feeds.
ABSENCE_TYPE_COLUMNS = {
    "vacaciones": "vacaciones_days",
    "enfermedad": "enfermedad_days",
    "permiso personal": "permiso_personal_days",
    "licencia médica": "licencia_medica_days",
}
VACATION = "vacaciones"
TREND_FIRST, TREND_LAST = "2023-01-01", "2024-12-01"


def _employees(src: SourceTables, *cols: str) -> DataFrame:
    return src.employees.select("employee_id", *cols)


def absence_days_by_department_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absences, absence days and absent employees per department and start month."""
    src = SourceTables(spark, base_dir)
    per_emp = src.spells.groupBy("employee_id", F.trunc("start_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("absences"), F.sum("days").alias("absence_days")
    )
    return (
        per_emp.join(_employees(src, "department_id"), "employee_id")
        .groupBy("department_id", "month")
        .agg(
            F.sum("absences").cast("long").alias("absences"),
            F.sum("absence_days").cast("long").alias("absence_days"),
            F.count(F.lit(1)).cast("long").alias("employees"),
        )
    )


def justified_absence_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department and normalised absence type: counts by justified flag and the justified share."""
    src = SourceTables(spark, base_dir)
    per_emp = src.spells.groupBy("employee_id", "absence_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("justified"), 1).otherwise(0)).alias("t"),
        F.sum(F.when(~F.col("justified"), 1).otherwise(0)).alias("f"),
        F.sum(F.when(F.col("justified").isNull(), 1).otherwise(0)).alias("u"),
    )
    per_dept_raw = (
        per_emp.join(_employees(src, "department_id"), "employee_id")
        .groupBy("department_id", "absence_type")
        .agg(F.sum("n").alias("n"), F.sum("t").alias("t"), F.sum("f").alias("f"), F.sum("u").alias("u"))
    )
    out = (
        per_dept_raw.withColumn("absence_type", nfc_lower_trim(F.col("absence_type")))
        .groupBy("department_id", "absence_type")
        .agg(
            F.sum("n").cast("long").alias("absences"),
            F.sum("t").cast("long").alias("justified_true"),
            F.sum("f").cast("long").alias("justified_false"),
            F.sum("u").cast("long").alias("justified_unknown"),
        )
    )
    known = F.col("justified_true") + F.col("justified_false")
    return out.withColumn(
        "share_justified", F.when(known > 0, F.col("justified_true") / known).cast("double")
    )


def absence_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous absence episodes per employee (overlapping or adjacent spells merged)."""
    src = SourceTables(spark, base_dir)
    return merge_spells(src.spells, ["employee_id"])


def absence_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each absence, the number of other absences of the same employee that share a day."""
    src = SourceTables(spark, base_dir)
    return overlap_counts(src.spells, ["employee_id"], "absence_id").filter(F.col("overlaps") > 0)


def absence_days_split_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each absence's days per calendar month it touches."""
    src = SourceTables(spark, base_dir)
    return split_by_month(src.spells.select("absence_id", "employee_id", "start_date", "end_date"), "start_date", "end_date").select(
        "absence_id", "employee_id", "month", F.col("days").cast("int").alias("days")
    )


def _covered_episodes(src: SourceTables) -> DataFrame:
    """Disjoint covered day ranges per matched employee (each absent day once)."""
    episodes = merge_spells(src.spells, ["employee_id"])
    return episodes.join(_employees(src, "department_id", "hire_date"), "employee_id")


def working_days_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday-to-Friday days absent per employee and year, each day counted once."""
    src = SourceTables(spark, base_dir)
    covered = _covered_episodes(src)
    by_year = split_by_year(covered, "episode_start", "episode_end")
    return (
        by_year.withColumn("_wd", weekdays_between(F.col("_lo"), F.col("_hi")))
        .groupBy("employee_id", F.col("year").cast("int").alias("year"))
        .agg(F.sum("_wd").cast("long").alias("working_days"))
        .filter(F.col("working_days") > 0)
    )


def absenteeism_rate_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absent employee-days over available employee-days per department and month (2023-2024)."""
    src = SourceTables(spark, base_dir)
    covered = _covered_episodes(src)
    lo, hi = F.to_date(F.lit(TREND_FIRST)), F.last_day(F.to_date(F.lit(TREND_LAST)))
    clipped = covered.filter((F.col("episode_end") >= lo) & (F.col("episode_start") <= hi)).select(
        "department_id", "hire_date",
        F.greatest("episode_start", lo).alias("s"),
        F.least("episode_end", hi).alias("e"),
    )
    # People hired later are not in the month's headcount, so their days don't count either.
    in_headcount = split_by_month(clipped, "s", "e").filter(F.col("hire_date") <= F.last_day("month"))
    absent = in_headcount.groupBy("department_id", "month").agg(
        F.sum("days").cast("long").alias("absent_days")
    )
    # Headcount: hires per department up to each month end, without a cross join:
    # each (department, first counted month) group is expanded to the months after it.
    first_month = F.greatest(F.trunc("hire_date", "month"), F.to_date(F.lit(TREND_FIRST)))
    hires = src.employees.filter(F.col("hire_date") <= hi).groupBy(
        "department_id", first_month.alias("_from")
    ).agg(F.count(F.lit(1)).alias("_n"))
    headcount = (
        hires.withColumn("month", F.explode(F.sequence("_from", F.to_date(F.lit(TREND_LAST)), F.expr("interval 1 month"))))
        .groupBy("department_id", "month")
        .agg(F.sum("_n").cast("long").alias("headcount"))
    )
    out = headcount.join(absent, ["department_id", "month"], "left").withColumn(
        "absent_days", F.coalesce(F.col("absent_days"), F.lit(0)).cast("long")
    )
    days_in_month = F.dayofmonth(F.last_day("month"))
    return out.filter(F.col("headcount") > 0).select(
        "department_id", "month", "headcount", "absent_days",
        (F.col("absent_days") / (F.col("headcount") * days_in_month)).cast("double").alias("rate"),
    )


def bradford_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bradford factor (spells squared times days) per employee and year, vacations excluded."""
    src = SourceTables(spark, base_dir)
    per_type = src.spells.groupBy("employee_id", F.year("start_date").alias("year"), "absence_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("days").alias("d")
    )
    unplanned = per_type.withColumn("_t", nfc_lower_trim(F.col("absence_type"))).filter(
        F.col("_t").isNull() | (F.col("_t") != F.lit(VACATION))
    )
    per_year = unplanned.groupBy("employee_id", "year").agg(
        F.sum("n").cast("long").alias("spells"), F.sum("d").cast("long").alias("days")
    )
    return (
        per_year.join(_employees(src), "employee_id", "left_semi")
        .filter(F.col("spells") > 0)
        .select(
            "employee_id", F.col("year").cast("int").alias("year"), "spells", "days",
            (F.col("spells") * F.col("spells") * F.col("days")).cast("long").alias("bradford"),
        )
    )


def top_absent_employees_per_department(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` employees with most absence days in each department (ties by employee_id)."""
    src = SourceTables(spark, base_dir)
    per_emp = src.spells.groupBy("employee_id").agg(F.sum("days").cast("long").alias("absence_days"))
    joined = per_emp.join(_employees(src, "department_id"), "employee_id")
    w = Window.partitionBy("department_id").orderBy(F.col("absence_days").desc(), F.col("employee_id"))
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("department_id", F.col("rank").cast("int").alias("rank"), "employee_id", "absence_days")
    )


def absence_trend_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company absence days per month (2023-2024, zero-filled) and the trailing three-month mean."""
    src = SourceTables(spark, base_dir)
    lo, hi = F.to_date(F.lit(TREND_FIRST)), F.last_day(F.to_date(F.lit(TREND_LAST)))
    monthly = (
        src.spells.filter((F.col("start_date") >= lo) & (F.col("start_date") <= hi))
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(F.sum("days").alias("absence_days"))
    )
    # The month series is fixed at 24 rows, so the ordered window below is bounded.
    series = month_series(spark, TREND_FIRST, TREND_LAST)
    filled = series.join(monthly, "month", "left").withColumn(
        "absence_days", F.coalesce(F.col("absence_days"), F.lit(0)).cast("long")
    )
    w = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return filled.select("month", "absence_days", F.avg("absence_days").over(w).cast("double").alias("rolling_3m"))


def absence_rollup_office_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absences and days by (office, department), office subtotals and a grand total."""
    src = SourceTables(spark, base_dir)
    per_emp = src.spells.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("d"))
    joined = per_emp.join(_employees(src, "office_code", "department_id"), "employee_id")
    return joined.rollup("office_code", "department_id").agg(
        (F.grouping("office_code") + F.grouping("department_id")).cast("int").alias("level"),
        F.sum("n").cast("long").alias("absences"),
        F.sum("d").cast("long").alias("absence_days"),
    ).select("level", "office_code", "department_id", "absences", "absence_days")


def absence_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absence days per department with one column per normalised absence type."""
    src = SourceTables(spark, base_dir)
    per_emp = src.spells.groupBy("employee_id", "absence_type").agg(F.sum("days").alias("d"))
    per_dept = (
        per_emp.join(_employees(src, "department_id"), "employee_id")
        .groupBy("department_id", "absence_type")
        .agg(F.sum("d").alias("d"))
        .withColumn("_t", nfc_lower_trim(F.col("absence_type")))
    )
    known = list(ABSENCE_TYPE_COLUMNS)
    aggs = [
        F.sum(F.when(F.col("_t") == t, F.col("d")).otherwise(0)).cast("long").alias(col)
        for t, col in ABSENCE_TYPE_COLUMNS.items()
    ]
    other = F.sum(F.when(F.col("_t").isin(known), 0).otherwise(F.col("d"))).cast("long").alias("other_days")
    return per_dept.groupBy("department_id").agg(*aggs, other)


def approx_distinct_absent_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct absent employees per start month (HyperLogLog++, 1% relative error)."""
    src = SourceTables(spark, base_dir)
    return src.spells.groupBy(F.trunc("start_date", "month").alias("month")).agg(
        F.approx_count_distinct("employee_id", rsd=0.01).cast("double").alias("distinct_employees")
    )


def as_of_fact_binding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bind each absence to the employee version valid on its start date (first version open to the past)."""
    src = SourceTables(spark, base_dir)
    versions = W.dimension_history(src, "dim_employee", with_keys=False).select(
        "employee_id", "valid_from", "valid_to", "department_id", "office_code"
    )
    spells = src.spells.select("absence_id", "employee_id", "start_date")
    bound = as_of_version(
        spells, versions, "employee_id", F.col("start_date").cast("timestamp_ntz"),
        [
            F.col("ver.valid_from").alias("employee_valid_from"),
            F.col("ver.department_id").alias("department_id"),
            F.col("ver.office_code").alias("office_code"),
        ],
        how="inner", open_past=True,
    )
    return bound.select("absence_id", "employee_id", "start_date", "employee_valid_from", "department_id", "office_code")


def duplicate_fact_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many absence facts per employee repeat an already stored (date, type, days) key."""
    src = SourceTables(spark, base_dir)
    dim = W.dimension_history(src, "dim_employee", with_keys=False)
    facts = W.absence_fact_history(src, dim, src.extract_times(), with_ids=False)
    return (
        facts.groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("fact_rows"),
            F.count_distinct("date", "absence_type", "total_days").cast("long").alias("distinct_keys"),
        )
        .withColumn("extra_rows", F.col("fact_rows") - F.col("distinct_keys"))
        .filter(F.col("extra_rows") > 0)
    )


def typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored absence extract row, read with the declared schema."""
    return SourceTables(spark, base_dir).raw("absences")


def inclusive_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inclusive day counts of absences and courses next to the stored counts."""
    src = SourceTables(spark, base_dir)
    a = src.absences.select(
        F.lit("absences").alias("table_name"), F.col("absence_id").alias("row_id"), "start_date", "end_date",
        F.col("total_days").alias("stored"),
    )
    c = src.courses.select(
        F.lit("courses").alias("table_name"), F.col("course_id").alias("row_id"), "start_date", "end_date",
        F.col("duration_days").alias("stored"),
    )
    both = a.unionByName(c).withColumn("days", inclusive_days("start_date", "end_date"))
    return both.select(
        "table_name", "row_id", "start_date", "end_date", "days", F.col("stored").cast("int").alias("stored"),
        (F.col("days") == F.col("stored")).alias("matches"),
    )
