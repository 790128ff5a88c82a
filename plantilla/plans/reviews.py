"""Performance review reports.

"Reviews" are the current state of each review (latest extract per
``review_id``); "valid" reviews have a score between 1.00 and 5.00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.keys import with_previous
from plantilla.sources.extracts import SourceTables

REVIEW_YEAR = 2024
HIRED_BY = "2024-06-30"


def mean_review_score_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reviews, mean, lowest and highest score per current department and year."""
    src = SourceTables(spark, base_dir)
    per_emp = src.valid_reviews.groupBy("employee_id", F.year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.min("score").alias("lo"), F.max("score").alias("hi")
    )
    joined = per_emp.join(src.employees.select("employee_id", "department_id"), "employee_id")
    return joined.groupBy("department_id", F.col("year").cast("int").alias("year")).agg(
        F.sum("n").cast("long").alias("reviews"),
        (F.sum("s").cast("double") / F.sum("n")).alias("mean_score"),
        F.min("lo").cast("decimal(3,2)").alias("min_score"),
        F.max("hi").cast("decimal(3,2)").alias("max_score"),
    )


def review_score_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score change from each employee's previous valid review."""
    src = SourceTables(spark, base_dir)
    # One employee may hold a large share of all reviews, so the previous review is found
    # through a global sequence instead of a window that sorts each employee in one task.
    r = with_previous(
        src.valid_reviews.select("review_id", "employee_id", "review_date", "score"),
        ["employee_id"], ["review_date", "review_id"], ["score"],
    )
    return r.filter(F.col("previous_score").isNotNull()).select(
        "review_id", "employee_id", "review_date", "previous_score", "score",
        (F.col("score") - F.col("previous_score")).cast("decimal(4,2)").alias("delta"),
    )


def latest_review_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's most recent review (latest date, then highest review_id)."""
    src = SourceTables(spark, base_dir)
    latest = src.reviews.groupBy("employee_id").agg(
        F.max_by(F.struct("review_id", "review_date", "score", "reviewer_id"), F.struct("review_date", "review_id")).alias("r")
    )
    return latest.select("employee_id", "r.review_id", "r.review_date", "r.score", "r.reviewer_id")


def employees_without_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current employees hired by mid-2024 with no review dated in 2024."""
    src = SourceTables(spark, base_dir)
    reviewed = src.reviews.filter(F.year("review_date") == REVIEW_YEAR).select("employee_id")
    return (
        src.employees.filter(F.col("hire_date") <= F.to_date(F.lit(HIRED_BY)))
        .join(reviewed, "employee_id", "left_anti")
        .select("employee_id", "department_id", "hire_date")
    )


def reviewer_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review classified as missing, self, manager, other or unknown reviewer."""
    src = SourceTables(spark, base_dir)
    emp = src.employees
    reviews = src.reviews.select("review_id", "employee_id", "reviewer_id")
    with_manager = reviews.join(emp.select("employee_id", F.col("manager_id").alias("_mgr")), "employee_id", "left")
    known = emp.select(F.col("employee_id").alias("reviewer_id"), F.lit(True).alias("_known"))
    j = with_manager.join(known, "reviewer_id", "left")
    rel = (
        F.when(F.col("reviewer_id").isNull(), "missing")
        .when(F.col("reviewer_id") == F.col("employee_id"), "self")
        .when(F.col("_mgr").isNotNull() & (F.col("reviewer_id") == F.col("_mgr")), "manager")
        .when(F.col("_known"), "other")
        .otherwise("unknown")
    )
    return j.select("review_id", "employee_id", "reviewer_id", rel.alias("relation"))


def reviewer_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reviews written per reviewer and year, people reviewed and mean score."""
    src = SourceTables(spark, base_dir)
    return (
        src.valid_reviews.filter(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id", F.year("review_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("reviews"),
            F.count_distinct("employee_id").cast("long").alias("employees"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
        )
    )
