"""The review score model beats (or matches within 5%) predicting the training mean."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantilla.plans import model
from plantilla.sources.extracts import SourceTables


def test_review_score_model_quality(spark, sf01):
    pred = model.review_score_model(spark, sf01)
    valid = SourceTables(spark, sf01).valid_reviews
    cutoff = F.lit(model.CUTOFF_DATE)
    truth = valid.filter(F.col("review_date") >= cutoff).select("review_id", F.col("score").cast("double").alias("y"))
    mean = valid.filter(F.col("review_date") < cutoff).agg(F.avg(F.col("score").cast("double"))).first()[0]
    j = pred.join(truth, "review_id")
    assert j.count() == truth.count() == pred.count()
    assert j.filter((F.col("predicted_score") < 1) | (F.col("predicted_score") > 5)).count() == 0
    mae = j.agg(F.avg(F.abs(F.col("predicted_score") - F.col("y")))).first()[0]
    base = j.agg(F.avg(F.abs(F.lit(mean) - F.col("y")))).first()[0]
    assert mae <= 1.05 * base


def test_prior_review_stats_match_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(3)
    day0 = dt.date(2023, 1, 1)
    # made-up reviews: one employee holds most of them, dates repeat, one employee has no history
    hist = [(rng.choice(["HOT", "HOT", "HOT", "A", "B"]), day0 + dt.timedelta(days=rng.randint(0, 60)), float(rng.randint(1, 5)))
            for _ in range(300)]
    rows = [(n, rng.choice(["HOT", "A", "B", "C"]), day0 + dt.timedelta(days=rng.randint(0, 70))) for n in range(120)]
    h = spark.createDataFrame(hist, "employee_id string, _hd date, _hs double")
    r = spark.createDataFrame(rows, "review_id bigint, employee_id string, review_date date")
    got = {x.review_id: x for x in model.prior_review_stats(r, h).collect()}
    for rid, emp, when in rows:
        earlier = [(d, s) for e, d, s in hist if e == emp and d < when]
        if not earlier:
            assert rid not in got
            continue
        g = got[rid]
        scores = [s for _, s in earlier]
        last_day = max(d for d, _ in earlier)
        assert g.prior_reviews == len(scores) and abs(g.prior_mean - sum(scores) / len(scores)) < 1e-9
        assert (g.prior_min, g.prior_max) == (min(scores), max(scores))
        assert g.prior_last in {s for d, s in earlier if d == last_day}
