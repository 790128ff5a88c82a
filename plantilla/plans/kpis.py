"""Monthly key figures per department: staff turnover, payroll movements, and the scorecard that joins all figures.

Employees count for the department they are in now, in every month.  The payroll bridge alone follows
them through the departments they were in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.operators.store import TableStore, fresh_store_root
from plantilla.plans.absences import absenteeism_rate_monthly
from plantilla.sources.extracts import SourceTables, latest_state
from plantilla.sources.schemas import TERMINATIONS

FIRST_MONTH, LAST_MONTH = "2023-01-01", "2024-12-01"


def leaving_days(spark: SparkSession, base_dir: str, employees: DataFrame) -> DataFrame:
    """Last day of every employee who has left: the latest one on record that is not before the hire date."""
    log = spark.read.schema(TERMINATIONS).parquet(f"{base_dir}/terminations.parquet")
    left = latest_state(log, ["termination_id"]).filter("last_day is not null").select("employee_id", "last_day")
    known = left.join(employees.select("employee_id", "hire_date"), "employee_id").filter("last_day >= hire_date")
    return known.groupBy("employee_id").agg(F.max("last_day").alias("last_day"))


def turnover_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leavers over average headcount per department and month of 2023 and 2024.

    A month's headcount follows from the hires and leavers before it, so the end of one month is
    the start of the next.
    """
    emp = SourceTables(spark, base_dir).employees.select("employee_id", "department_id", "hire_date")
    first, last = F.lit(FIRST_MONTH).cast("date"), F.lit(LAST_MONTH).cast("date")
    zero, one = F.lit(0).alias("hires"), F.lit(1).alias("leavers")
    hired = emp.select("department_id", F.col("hire_date").alias("day"), F.lit(1).alias("hires"), F.lit(0).alias("leavers"))
    left = emp.join(leaving_days(spark, base_dir, emp), "employee_id").select("department_id", F.col("last_day").alias("day"), zero, one)
    every_month = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("day")
    grid = emp.select("department_id").distinct().select("department_id", every_month, zero, F.lit(0).alias("leavers"))
    # All that happened before the first month is one opening entry.
    month = F.greatest(F.trunc("day", "month"), F.add_months(first, -1)).alias("month")
    moves = hired.unionByName(left).unionByName(grid).groupBy("department_id", month)
    moves = moves.agg(F.sum("hires").alias("hires"), F.sum("leavers").alias("leavers")).filter(F.col("month") <= last)
    so_far = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("hires") - F.col("leavers")).over(so_far)
    out = moves.withColumn("headcount_end", end).withColumn("headcount_start", F.col("headcount_end") - F.col("hires") + F.col("leavers"))
    average = (F.col("headcount_start") + F.col("headcount_end")) / 2
    return out.filter((F.col("month") >= first) & (F.greatest("headcount_start", "hires", "leavers") > 0)).select(
        "department_id", "month", "headcount_start", "hires", "leavers", "headcount_end",
        average.alias("average_headcount"),
        F.try_divide(F.col("leavers").cast("double"), average).alias("turnover_rate"),
    )


def staff_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department and salary of everyone employed, as known at 01:00 on the first of each month.

    One row per state, from the first to the last month (``from``, ``to``) at whose start it holds.  Covers
    the first day of every month and the day after the last one.
    """
    src = SourceTables(spark, base_dir)
    # A state counts from the first month's start that it was extracted by, until the next one's.
    before = F.expr("interval '0 01:00:00.000001' day to second")

    def first_start(at: str) -> Column:
        return F.add_months(F.trunc((F.col(at) - before).cast("date"), "month"), 1)

    following = F.lead("extracted_at").over(Window.partitionBy("employee_id").orderBy("extracted_at"))
    start, end = F.lit(FIRST_MONTH).cast("date"), F.add_months(F.lit(LAST_MONTH).cast("date"), 1)
    left = leaving_days(spark, base_dir, src.employees)
    log = src.raw("employees").select("employee_id", "department_id", "salary", "hire_date", "extracted_at").join(left, "employee_id", "left")
    states = log.withColumn("next", following).filter("hire_date is not null")
    hired = F.add_months(F.trunc("hire_date", "month"), 1)
    states = states.withColumn("from", F.greatest(first_start("extracted_at"), start, hired))
    states = states.withColumn("to", F.least(F.add_months(first_start("next"), -1), end, F.trunc("last_day", "month")))
    return states.filter("from <= to").select("employee_id", "department_id", "salary", "extracted_at", "from", "to")


def payroll_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """What moved each department's payroll in every month of 2023 and 2024.

    The closing payroll is the opening one plus joiners, pay changes and transfers in, less leavers and
    transfers out.  A transfer leaves with the old salary and arrives with the new one.

    Periods are compared with their neighbours before they are spread over their months, so months are
    only ever summed up, never sorted or shuffled per employee.
    """
    by_time = Window.partitionBy("employee_id").orderBy("extracted_at")
    state = F.struct("department_id", "salary")
    periods = staff_periods(spark, base_dir).select(
        "from", "to", state.alias("state"), F.lag("to").over(by_time).alias("last_to"),
        F.lead("from").over(by_time).alias("next_from"), F.lead(state).over(by_time).alias("next_state"),
    )
    # Whoever comes from no earlier period joins in the month before this one's first day.
    begins = F.when(F.add_months("last_to", 1) == F.col("from"), F.col("from")).otherwise(F.add_months("from", -1))
    months = periods.select("*", F.explode(F.sequence(begins, "to", F.expr("interval 1 month"))).alias("month"))
    follows = F.when(F.col("next_from") == F.add_months("to", 1), F.col("next_state"))
    moves = months.select(
        "month", F.when(F.col("month") >= F.col("from"), F.col("state")).alias("old"),
        F.when(F.col("month") < F.col("to"), F.col("state")).otherwise(follows).alias("new"),
    )
    old, new = F.col("old.salary"), F.col("new.salary")
    joined, left = F.col("old").isNull(), F.col("new").isNull()
    stayed = ~joined & ~left & F.col("old.department_id").eqNullSafe(F.col("new.department_id"))
    moved = ~joined & ~left & ~stayed

    def entry(department: str, **amounts: Column) -> Column:
        parts = ("opening", "joiners", "leavers", "pay_changes", "transfers_in", "transfers_out", "closing")
        values = [F.coalesce(amounts.get(p, F.lit(0)), F.lit(0)).cast("decimal(12,2)").alias(p) for p in parts]
        return F.struct(F.col(department).alias("department_id"), *values)

    entries = F.array_compact(F.array(
        F.when(~joined, entry("old.department_id", opening=old, leavers=F.when(left, old), transfers_out=F.when(moved, old))),
        F.when(~left, entry(
            "new.department_id", closing=new, joiners=F.when(joined, new), transfers_in=F.when(moved, new), pay_changes=F.when(stayed, new - old)
        )),
    ))
    first, last = (F.lit(m).cast("date") for m in (FIRST_MONTH, LAST_MONTH))
    booked = moves.filter(F.col("month").between(first, last)).select("month", F.inline(entries))
    amounts = [c for c in booked.columns if c not in ("month", "department_id")]
    return booked.groupBy("department_id", "month").agg(*[F.sum(c).cast("decimal(22,2)").alias(c) for c in amounts])


def _by_month(records: DataFrame, employees: DataFrame, day: str, value: str) -> DataFrame:
    """Number of records, and sum and number of their known values, per department and month."""
    month = F.trunc(day, "month").alias("month")
    # Combined per employee first, so one with very many records is not shuffled whole.
    each = records.groupBy("employee_id", month).agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.count(value).alias("known"))
    found = each.join(employees.select("employee_id", "department_id"), "employee_id").groupBy("department_id", "month")
    found = found.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("known").alias("known"))
    return found.filter(F.col("month").between(F.lit(FIRST_MONTH).cast("date"), F.lit(LAST_MONTH).cast("date")))


def department_scorecard(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Staffing, turnover, absence, reviews and training per department and month, kept as a warehouse table.

    Every part is reduced to one row per department and month before they are joined.  A part
    without a row leaves its counts at 0 and its rates, mean and cost NULL.
    """
    src = SourceTables(spark, base_dir)
    reviews = _by_month(src.valid_reviews, src.employees, "review_date", "score")
    done = src.enrollments.filter(F.col("completed") & F.col("completed_on").isNotNull())
    trainings = _by_month(done.join(src.courses.select("course_id", "cost"), "course_id"), src.employees, "completed_on", "cost")
    parts = [
        turnover_by_department(spark, base_dir).select("department_id", "month", "headcount_end", "leavers", "turnover_rate"),
        absenteeism_rate_monthly(spark, base_dir).select("department_id", "month", "absent_days", F.col("rate").alias("absence_rate")),
        reviews.select(
            "department_id", "month", F.col("n").alias("reviews"), (F.col("total").cast("double") / F.col("known")).alias("mean_score")
        ),
        trainings.select(
            "department_id", "month", F.col("n").alias("trainings"), F.col("total").cast("decimal(22,2)").alias("training_cost")
        ),
    ]
    whole = reduce(lambda a, b: a.join(b, ["department_id", "month"], "full"), parts)
    whole = whole.fillna(0, ["headcount_end", "leavers", "absent_days", "reviews", "trainings"])
    store = TableStore(spark, root or fresh_store_root(spark, "scorecard"))
    store.replace("department_scorecard", whole)
    return store.read("department_scorecard", whole.schema)
