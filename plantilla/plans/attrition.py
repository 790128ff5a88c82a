"""Risk that an employee leaves soon, learned from past departures with Spark ML.

The staff of a day is described only by what had been extracted by then.  The model is trained on the
staff of earlier days, whose departures are known by the cut-off, and applied to the staff at the
cut-off.  Every feature is one aggregate per employee, so what is trained on grows with the
employees, not with their absences.  Departures are mostly chance, so the weights are shrunk and
probabilities stay near the usual share of leavers where the features say little.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.sources.extracts import SourceTables, is_completed, latest_state, valid_spells
from plantilla.sources.schemas import TERMINATIONS

CUTOFF = dt.date(2024, 7, 1)
# Days whose staff the model learns from; their six months end by the cut-off and don't overlap.
TRAINING_DAYS = (dt.date(2023, 7, 1), dt.date(2024, 1, 1))
MONTHS_AHEAD = 6
SHRINKAGE = 0.01
FEATURES = ["tenure", "new", "age", "pay", "absence_days", "last_score", "courses"]


def extracted_by(day: dt.date) -> dt.datetime:
    """Time of the nightly extract of ``day``."""
    return dt.datetime.combine(day, dt.time(1))


def departures(src: SourceTables, day: dt.date) -> DataFrame:
    """Departures on record on ``day``, withdrawn ones left out."""
    log = src.spark.read.schema(TERMINATIONS).parquet(f"{src.base_dir}/terminations.parquet")
    return latest_state(log, ["termination_id"], extracted_by(day)).filter("last_day is not null").select("employee_id", "last_day")


def staff_on(src: SourceTables, day: dt.date) -> DataFrame:
    """Everyone employed on ``day`` who is not known to be leaving, with the model's features."""
    at, today = extracted_by(day), F.lit(day)
    people = src.as_of("employees", at).filter(F.col("hire_date") <= today).join(departures(src, day), "employee_id", "left_anti")
    years = F.datediff(today, "hire_date") / 365.25
    people = people.select(
        "employee_id", "hire_date", F.log1p(years).alias("tenure"), (years < 1).cast("double").alias("new"),
        (F.datediff(today, "birth_date") / 365.25).alias("age"), F.log1p(F.greatest(F.col("salary").cast("double"), F.lit(0.0))).alias("pay"),
    )
    recent = valid_spells(src.as_of("absences", at)).filter(F.col("start_date").between(F.add_months(today, -12), today))
    absent = recent.groupBy("employee_id").agg(F.log1p(F.sum("days")).alias("absence_days"))
    scores = src.as_of("reviews", at).filter(F.col("score").between(1, 5)).groupBy("employee_id")
    scores = scores.agg(F.max_by(F.col("score").cast("double"), F.struct("review_date", "review_id")).alias("last_score"))
    courses = src.as_of("enrollments", at).filter(is_completed()).groupBy("employee_id").agg(F.log1p(F.count("*")).alias("courses"))
    for part in (absent, scores, courses):
        people = people.join(part, "employee_id", "left")
    # Who has no review yet counts as reviewed with the middle of the scale.
    return people.fillna(3.0, ["last_score"]).fillna(0.0, FEATURES)


def with_outcome(staff: DataFrame, known: DataFrame, day: dt.date) -> DataFrame:
    """Adds ``label``: 1 for those whose last day falls in the months after ``day``, by the ``known`` departures."""
    left = staff.select("employee_id", "hire_date").join(known, "employee_id").filter("last_day >= hire_date")
    left = left.groupBy("employee_id").agg(F.max("last_day").alias("last_day"))
    soon = (F.col("last_day") >= F.lit(day)) & (F.col("last_day") < F.add_months(F.lit(day), MONTHS_AHEAD))
    return staff.join(left, "employee_id", "left").withColumn("label", F.coalesce(soon, F.lit(False)).cast("double"))


def attrition_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of leaving within six months of the cut-off, for everyone employed then and not known to leave.

    Without any earlier staff there is nothing to learn from, and the probability is 0.
    """
    src = SourceTables(spark, base_dir)
    known = departures(src, CUTOFF)
    past = reduce(DataFrame.unionByName, [with_outcome(staff_on(src, day), known, day) for day in TRAINING_DAYS]).checkpoint()
    staff = staff_on(src, CUTOFF)
    if past.isEmpty():
        return staff.select("employee_id", F.lit(0.0).alias("probability"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=SHRINKAGE)]
    scored = Pipeline(stages=steps).fit(past).transform(staff)
    return scored.select("employee_id", vector_to_array("probability")[1].alias("probability"))
