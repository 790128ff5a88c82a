"""Generators: repeatable at any partitioning and within their stated rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantilla.plans import generate
from plantilla.sources.extracts import SourceTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", ["generate_employees", "generate_absences", "generate_reviews", "generate_enrollments", "assign_managers"])
def test_same_seed_same_rows_at_any_partitioning(spark, sf001, job):
    fn = getattr(generate, job)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = _rows(fn(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = _rows(fn(spark, sf001))
    assert one == eight and len(one) > 0


def test_employee_rules(spark, sf001):
    emp = generate.generate_employees(spark, sf001, n=60, seed=3).cache()
    src = SourceTables(spark, sf001)
    assert emp.count() == 60 and emp.select("email").distinct().count() == 60
    assert emp.filter(F.col("email") != F.lower("email")).count() == 0
    assert emp.filter(~F.col("employee_id").rlike("^EMP[0-9]{4}$")).count() == 0
    bands = emp.join(src.positions, "position_id").filter((F.col("salary") < F.col("min_salary")) | (F.col("salary") > F.col("max_salary")))
    assert bands.count() == 0
    assert emp.join(src.current("departments"), "department_id", "left_anti").count() == 0
    assert emp.join(src.current("offices"), "office_code", "left_anti").count() == 0
    assert emp.filter((F.col("birth_date") < dt.date(1970, 1, 1)) | (F.col("birth_date") > dt.date(2011, 1, 25))).count() == 0
    assert emp.filter((F.col("hire_date") < dt.date(2016, 1, 1)) | (F.col("hire_date") > dt.date(2024, 3, 18))).count() == 0
    wide = generate.generate_employees(spark, sf001, n=12000, seed=3)
    assert wide.filter(F.col("employee_id") == "EMP12000").count() == 1


def test_reviews_and_managers(spark, sf001):
    rev = generate.generate_reviews(spark, sf001, seed=5)
    n = SourceTables(spark, sf001).employees.count()
    assert rev.count() == n and rev.select("review_id").distinct().count() == n
    assert rev.filter(F.col("reviewer_id") == F.col("employee_id")).count() == 0
    assert rev.filter((F.col("score") < 1) | (F.col("score") > 5)).count() == 0
    mgr = generate.assign_managers(spark, sf001, seed=5)
    heads = [r[0] for r in SourceTables(spark, sf001).employees.select("employee_id").orderBy("employee_id").limit(8).collect()]
    assert mgr.filter(F.col("manager_id").isNull()).count() == 8
    assert mgr.filter(F.col("manager_id").isNotNull() & ~F.col("manager_id").isin(heads)).count() == 0
    assert mgr.filter(F.col("manager_id") == F.col("employee_id")).count() == 0


def test_absence_and_enrollment_rules(spark, sf001):
    a = generate.generate_absences(spark, sf001, n=140, seed=1)
    assert a.count() == 140
    assert a.filter(F.datediff("end_date", "start_date") + 1 != F.col("total_days")).count() == 0
    assert a.filter((F.col("total_days") < 2) | (F.col("total_days") > 8)).count() == 0
    share = a.filter("justified").count() / 140
    assert 0.6 < share < 0.9
    e = generate.generate_enrollments(spark, sf001, attempts=100, seed=1)
    assert e.count() <= 100 and e.select("employee_id", "course_id").distinct().count() == e.count()
    assert e.filter((F.col("score") < 60) | (F.col("score") > 100)).count() == 0
