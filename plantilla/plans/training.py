"""Training reports on enrollments and courses.

"Enrollments" are the current state of each (employee, course) enrollment;
an enrollment is completed when its trimmed, lower-cased status is
'completada'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.operators.tables import insert_if_absent as insert_first
from plantilla.sources.extracts import SourceTables, is_completed

ENROLLMENT_COLUMNS = ["employee_id", "course_id", "score", "completed_on", "status", "comments", "extracted_at"]


def training_completion_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolled, completed, completion rate and mean completed score per course."""
    src = SourceTables(spark, base_dir)
    e = src.enrollments
    agg = e.groupBy("course_id").agg(
        F.count(F.lit(1)).cast("long").alias("enrolled"),
        F.sum(F.col("completed").cast("int")).cast("long").alias("completed"),
        F.avg(F.when(F.col("completed"), F.col("score").cast("double"))).alias("mean_score"),
    )
    names = src.courses.select("course_id", "name")
    return agg.join(names, "course_id", "left").select(
        "course_id", "name", "enrolled", "completed",
        (F.col("completed") / F.col("enrolled")).cast("double").alias("completion_rate"), "mean_score",
    )


def training_cost_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of completed, dated trainings per current department and completion year."""
    src = SourceTables(spark, base_dir)
    done = src.enrollments.filter(F.col("completed") & F.col("completed_on").isNotNull()).select(
        "employee_id", "course_id", F.year("completed_on").alias("year")
    )
    with_cost = done.join(src.courses.select("course_id", "cost"), "course_id")
    per_emp = with_cost.groupBy("employee_id", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("c"), F.count("cost").alias("nc")
    )
    joined = per_emp.join(src.employees.select("employee_id", "department_id"), "employee_id")
    return joined.groupBy("department_id", F.col("year").cast("int").alias("year")).agg(
        F.sum("n").cast("long").alias("trainings"),
        F.count(F.lit(1)).cast("long").alias("employees"),
        F.when(F.sum("nc") > 0, F.sum("c")).cast("decimal(22,2)").alias("total_cost"),
    )


def employees_never_trained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current employees with no completed course, and their open enrollments."""
    src = SourceTables(spark, base_dir)
    per_emp = src.enrollments.groupBy("employee_id").agg(
        F.sum(F.col("completed").cast("int")).alias("_done"),
        F.sum((~F.col("completed")).cast("int")).alias("open_enrollments"),
    )
    j = src.employees.select("employee_id", "department_id").join(per_emp, "employee_id", "left")
    return j.filter(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "employee_id", "department_id", F.coalesce("open_enrollments", F.lit(0)).cast("long").alias("open_enrollments")
    )


def course_popularity_top(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` courses by distinct enrolled employees (ties by course_id)."""
    src = SourceTables(spark, base_dir)
    counts = src.enrollments.groupBy("course_id").agg(F.count_distinct("employee_id").cast("long").alias("enrolled"))
    # A top-k: Spark plans orderBy + limit as TakeOrderedAndProject (per-partition top-k, then merge).
    topk = counts.orderBy(F.col("enrolled").desc(), F.col("course_id")).limit(top)
    w = Window.orderBy(F.col("enrolled").desc(), F.col("course_id"))
    ranked = topk.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.join(src.courses.select("course_id", "name"), "course_id", "left").select("rank", "course_id", "name", "enrolled")


def enrollment_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and mean days of status changes between consecutive enrollment extracts."""
    src = SourceTables(spark, base_dir)
    w = Window.partitionBy("employee_id", "course_id").orderBy("extracted_at")
    states = src.raw("enrollments").dropDuplicates(["employee_id", "course_id", "extracted_at"]).select(
        "employee_id", "course_id", "extracted_at", F.lower(F.trim("status")).alias("to_status"),
    )
    paired = states.select(
        "*", F.lag("to_status").over(w).alias("from_status"), F.lag("extracted_at").over(w).alias("_prev_at")
    ).filter(F.col("_prev_at").isNotNull() & ~F.col("to_status").eqNullSafe(F.col("from_status")))
    secs = F.unix_timestamp(F.col("extracted_at").cast("timestamp")) - F.unix_timestamp(F.col("_prev_at").cast("timestamp"))
    return paired.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"), F.avg(secs / 86400.0).alias("mean_days")
    )


def insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer enrollment rows in extract order to an empty keyed table; the first per key wins."""
    src = SourceTables(spark, base_dir)
    rows = src.raw("enrollments").select(ENROLLMENT_COLUMNS)
    empty = spark.createDataFrame([], rows.schema)
    return insert_first(empty, rows, ["employee_id", "course_id"], ["extracted_at"]).select(ENROLLMENT_COLUMNS)


def approx_training_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of valid training scores per course."""
    src = SourceTables(spark, base_dir)
    scored = src.enrollments.filter(F.col("score").isNotNull() & F.col("score").between(0, 100))
    q = F.percentile_approx(F.col("score").cast("double"), [0.25, 0.5, 0.75, 0.9], 10000)
    return scored.groupBy("course_id").agg(F.count(F.lit(1)).cast("long").alias("scored"), q.alias("_q")).select(
        "course_id", "scored",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"),
    )
