"""Review score prediction with Spark ML.

Features are built only from data extracted before the cutoff: the
employee's earlier review scores, absences, training and pay.  Every feature
is an aggregate joined by ``employee_id`` (absences are reduced per employee
first), so the feature table grows with the reviews, not with the absence
log.  A linear regression is trained on reviews dated before the cutoff.  Most of
a score is chance, so its weights are shrunk towards zero, which keeps predictions
near the mean where the features say little.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.text import nfc_lower_trim
from plantilla.sources.extracts import SourceTables, latest_state, valid_spells

CUTOFF_DATE = dt.date(2024, 10, 1)
CUTOFF_TS = dt.datetime(2024, 10, 1, 1, 0, 0)
SHRINKAGE = 0.1

FEATURES = [
    "prior_reviews", "prior_mean", "prior_last", "prior_min", "prior_max",
    "absence_days", "spells", "unplanned_spells", "courses_completed", "training_mean",
    "salary", "band_position", "tenure_years", "age_years", "has_prior",
]


def _before_cutoff(df: DataFrame) -> DataFrame:
    return df.filter(F.col("extracted_at") < F.lit(CUTOFF_TS).cast("timestamp_ntz"))


def prior_review_stats(rows: DataFrame, hist: DataFrame) -> DataFrame:
    """Per row of ``rows``: count, mean, last, min and max of the employee's ``hist`` scores dated strictly earlier.

    Rows and earlier scores are merged into one running window per employee
    (a range frame ending the day before), so the work is linear in an
    employee's reviews rather than one join row per pair of them.  Rows
    without an earlier score are left out, as an inner join would.
    """
    day = F.datediff(F.col("_d"), F.lit("1970-01-01"))
    probes = rows.select(
        "review_id", "employee_id", F.col("review_date").alias("_d"),
        F.lit(None).cast("date").alias("_ed"), F.lit(None).cast("double").alias("_hs"),
    )
    events = hist.select(
        F.lit(None).cast(rows.schema["review_id"].dataType).alias("review_id"), "employee_id",
        F.col("_hd").alias("_d"), F.col("_hd").alias("_ed"), "_hs",
    )
    w = Window.partitionBy("employee_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    n = F.count("_hs").over(w)
    return (
        probes.unionByName(events)
        .select(
            "review_id", n.alias("_n"),
            F.avg("_hs").over(w).alias("prior_mean"),
            F.max_by("_hs", "_ed").over(w).alias("prior_last"),
            F.min("_hs").over(w).alias("prior_min"),
            F.max("_hs").over(w).alias("prior_max"),
        )
        .filter(F.col("review_id").isNotNull() & (F.col("_n") > 0))
        .select("review_id", F.col("_n").cast("double").alias("prior_reviews"), "prior_mean", "prior_last", "prior_min", "prior_max")
    )


def review_features(src: SourceTables, rows: DataFrame) -> DataFrame:
    """Features for ``rows`` (review_id, employee_id, review_date) from pre-cutoff extracts."""
    hist = latest_state(_before_cutoff(src.raw("reviews")), ["review_id"]).filter(
        F.col("score").between(1, 5) & (F.col("review_date") < F.lit(CUTOFF_DATE))
    ).select("employee_id", F.col("review_date").alias("_hd"), F.col("score").cast("double").alias("_hs"))
    prior = prior_review_stats(rows, hist)
    spells = valid_spells(latest_state(_before_cutoff(src.raw("absences")), ["absence_id"]))
    per_type = spells.groupBy("employee_id", "absence_type").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("d"))
    absence = (
        per_type.withColumn("_t", nfc_lower_trim(F.col("absence_type")))
        .groupBy("employee_id")
        .agg(
            F.sum("d").cast("double").alias("absence_days"),
            F.sum("n").cast("double").alias("spells"),
            F.sum(F.when(F.col("_t") != "vacaciones", F.col("n")).otherwise(0)).cast("double").alias("unplanned_spells"),
        )
    )
    enr = latest_state(_before_cutoff(src.raw("enrollments")), ["employee_id", "course_id"])
    done = F.coalesce(F.lower(F.trim("status")) == "completada", F.lit(False))
    training = enr.groupBy("employee_id").agg(
        F.sum(done.cast("double")).alias("courses_completed"),
        F.avg(F.when(done, F.col("score").cast("double"))).alias("training_mean"),
    )
    emp = latest_state(_before_cutoff(src.raw("employees")), ["employee_id"])
    # The planner broadcasts the position catalogue when its measured size is under the threshold.
    pos = src.positions.select("position_id", "min_salary", "max_salary")
    staff = emp.join(pos, "position_id", "left").select(
        "employee_id",
        F.col("salary").cast("double").alias("salary"),
        F.when(F.col("max_salary") > F.col("min_salary"),
               (F.col("salary") - F.col("min_salary")) / (F.col("max_salary") - F.col("min_salary"))).cast("double").alias("band_position"),
        (F.datediff(F.lit(CUTOFF_DATE), F.col("hire_date")) / 365.25).alias("tenure_years"),
        (F.datediff(F.lit(CUTOFF_DATE), F.col("birth_date")) / 365.25).alias("age_years"),
    )
    out = (
        rows.join(prior, "review_id", "left")
        .join(absence, "employee_id", "left")
        .join(training, "employee_id", "left")
        .join(staff, "employee_id", "left")
        .withColumn("has_prior", F.col("prior_reviews").isNotNull().cast("double"))
    )
    return out.fillna(0.0, subset=FEATURES).fillna(-1.0, subset=["prior_mean", "prior_last", "prior_min", "prior_max"])


def review_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted score for every valid review dated on or after the cutoff.

    Without a review before the cutoff there is nothing to learn, and every score is predicted as
    the middle of the scale.
    """
    src = SourceTables(spark, base_dir)
    valid = src.valid_reviews.select("review_id", "employee_id", "review_date", F.col("score").cast("double").alias("label"))
    train = review_features(src, valid.filter(F.col("review_date") < F.lit(CUTOFF_DATE))).checkpoint()
    target = review_features(src, valid.filter(F.col("review_date") >= F.lit(CUTOFF_DATE)).drop("label"))
    if train.isEmpty():
        return target.select("review_id", F.lit(3.0).alias("predicted_score"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LinearRegression(labelCol="label", featuresCol="features", regParam=SHRINKAGE)
    scored = Pipeline(stages=[assembler, model]).fit(train).transform(target)
    return scored.select("review_id", F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0)).alias("predicted_score"))
