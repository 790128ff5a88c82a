"""The attrition model beats guessing the share of leavers by no less than allowed, and never looks ahead."""

from __future__ import annotations

import pytest
from helpers import write_sources
from pyspark.sql import functions as F

from plantilla.plans.attrition import CUTOFF, MONTHS_AHEAD, attrition_risk_model, extracted_by
from plantilla.plans.kpis import leaving_days
from plantilla.sources.extracts import SourceTables
from plantilla.sources.schemas import EXTRACT_LOGS, TERMINATIONS


def test_close_to_the_outcome(spark, sf01):
    left = leaving_days(spark, sf01, SourceTables(spark, sf01).employees)
    end = F.add_months(F.lit(CUTOFF), MONTHS_AHEAD)
    left = left.filter((F.col("last_day") >= F.lit(CUTOFF)) & (F.col("last_day") < end)).select("employee_id", F.lit(1.0).alias("outcome"))
    rows = attrition_risk_model(spark, sf01).join(left, "employee_id", "left").fillna(0.0, ["outcome"]).toPandas()
    assert rows["employee_id"].is_unique and rows["probability"].between(0, 1).all()
    share = rows["outcome"].mean()
    assert 0 < share < 0.2
    assert ((rows["probability"] - rows["outcome"]) ** 2).mean() <= 1.05 * share * (1 - share)


def test_later_extracts_change_nothing(spark, sf001, tmp_path):
    until = F.lit(extracted_by(CUTOFF)).cast("timestamp_ntz")
    for table in (*EXTRACT_LOGS, "terminations"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").filter(F.col("extracted_at") <= until)
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    whole, early = ({r[0]: r[1] for r in attrition_risk_model(spark, base).collect()} for base in (sf001, str(tmp_path)))
    assert whole and whole == pytest.approx(early, abs=1e-6)


def test_nobody_to_learn_from(spark):
    base = write_sources(spark, {})
    spark.createDataFrame([], TERMINATIONS).write.parquet(f"{base}/terminations.parquet")
    assert attrition_risk_model(spark, base).count() == 0
