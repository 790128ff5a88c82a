"""Dimension syncs and fact loads: the scheduled per-run load and the one-pass replay agree,
and both keep the load semantics (history reloaded after a new employee version, equal rows in
one batch all kept, corrections to non-key columns ignored)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import D, T1, T2, T3, absence, employee, enrollment, review, write_sources
from plantilla.operators.scd2 import scd2_history, scd2_merge
from plantilla.plans import warehouse as W
from plantilla.sources.extracts import SourceTables


@pytest.fixture(scope="module")
def scenario(spark):
    emps = [
        employee("E1", T1, salary="100.00"),
        employee("E1", T2, salary="200.00"),
        employee("E2", T1, dept="D2"),
        employee("E2", T1, dept="D2"),  # re-sent copy
        employee("E3", T3),
        employee("E9", T1),
    ]
    abs_ = [
        absence(1, "E1", D(2024, 1, 10), D(2024, 1, 12), T1, kind="Vacaciones"),
        absence(2, "E2", D(2024, 1, 5), D(2024, 1, 6), T1),
        absence(2, "E2", D(2024, 1, 5), D(2024, 1, 7), T2),  # end date corrected
        absence(3, "E2", D(2024, 1, 20), D(2024, 1, 20), T1, justified=True),
        absence(3, "E2", D(2024, 1, 20), D(2024, 1, 20), T2, justified=False),  # justified corrected
        absence(4, "E2", D(2024, 1, 25), D(2024, 1, 26), T1),
        absence(5, "E2", D(2024, 1, 25), D(2024, 1, 26), T1),  # equal key in the same batch
        absence(6, "E2", D(2024, 1, 25), D(2024, 1, 26), T2),  # equal key in a later batch
        absence(7, "E1", D(2024, 1, 15), D(2024, 1, 15), T1),
        absence(8, "E3", D(2024, 1, 2), D(2024, 1, 3), T1),  # employee appears only at T3
        absence(9, "E2", D(2024, 1, 9), None, T1),  # no end date: never loaded
        absence(10, "E2", D(2024, 1, 9), D(2024, 1, 8), T1),  # end before start: never loaded
    ]
    revs = [
        review(1, "E2", D(2024, 1, 15), "4.00", T1, reviewer="E9"),
        review(2, "E2", D(2024, 1, 16), "5.01", T1),  # out of range
        review(3, "E2", D(2024, 1, 17), "3.00", T1, reviewer="EX"),  # unknown reviewer
        review(4, "E2", D(2024, 1, 18), "3.00", T1, reviewer=None),  # missing reviewer
    ]
    enrs = [
        enrollment("E2", 1, T1, status="En Curso", completed=D(2024, 1, 3)),  # dated but in progress
        enrollment("E2", 2, T1, status="Completada", completed=None, score="80.00"),  # completed, undated
    ]
    base = write_sources(spark, {"employees": emps, "absences": abs_, "reviews": revs, "enrollments": enrs})
    return base


_LOADED: dict = {}


def _incremental(spark, base, match_on="version"):
    """The scenario loaded run by run (built once per match mode; tests only read it)."""
    if (base, match_on) not in _LOADED:
        wh = W.Warehouse(spark, base, match_on=match_on)
        for t in (T1, T2, T3):
            wh.refresh(t)
        _LOADED[(base, match_on)] = wh
    return _LOADED[(base, match_on)]


def test_absence_fact_semantics(spark, scenario):
    wh = _incremental(spark, scenario)
    facts = wh.facts("fact_absences")
    per_run = {r["loaded_at"]: r["count"] for r in facts.groupBy("loaded_at").count().collect()}
    assert per_run == {T1: 6, T2: 3, T3: 1}
    t2 = {(r["employee_id"], r["date"], r["total_days"]) for r in facts.filter(F.col("loaded_at") == T2).collect()}
    assert t2 == {("E1", D(2024, 1, 10), 3), ("E1", D(2024, 1, 15), 1), ("E2", D(2024, 1, 5), 3)}


def test_match_by_employee_does_not_reload_history(spark, scenario):
    facts = _incremental(spark, scenario, "employee_id").facts("fact_absences")
    per_run = {r["loaded_at"]: r["count"] for r in facts.groupBy("loaded_at").count().collect()}
    assert per_run == {T1: 6, T2: 1, T3: 1}


@pytest.mark.parametrize("match_on", ["version", "employee_id"])
def test_replay_equals_incremental(spark, scenario, match_on):
    wh = _incremental(spark, scenario, match_on)
    src = SourceTables(spark, scenario)
    dim = W.dimension_history(src, "dim_employee")
    cols = [c for c in W.FACT_COLUMNS["fact_absences"] if c != "fact_id"]
    a = wh.facts("fact_absences").select(cols)
    b = W.absence_fact_history(src, dim, [T1, T2, T3], match_on).select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for name, build in [("fact_reviews", W.review_fact_history), ("fact_training", W.training_fact_history)]:
        if match_on != "version":
            continue
        cols = [c for c in W.FACT_COLUMNS[name] if c != "fact_id"]
        a, b = wh.facts(name).select(cols), build(src, dim, [T1, T2, T3]).select(cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_review_and_training_rules(spark, scenario):
    wh = _incremental(spark, scenario)
    reviews = {r["date"]: r for r in wh.facts("fact_reviews").collect()}
    assert set(reviews) == {D(2024, 1, 15), D(2024, 1, 17)}
    assert reviews[D(2024, 1, 15)]["reviewer_id"] == "E9"
    assert reviews[D(2024, 1, 17)]["reviewer_id"] is None and reviews[D(2024, 1, 17)]["reviewer_valid_from"] is None
    training = wh.facts("fact_training").collect()
    assert [(r["course_id"], r["status"]) for r in training] == [(1, "En Curso")]


def test_fact_ids_unique(spark, scenario):
    facts = _incremental(spark, scenario).facts("fact_absences")
    assert facts.select("fact_id").distinct().count() == facts.count()


def test_rerun_reject_and_resume(spark, scenario):
    wh = _incremental(spark, scenario)
    before = wh.facts("fact_absences").count()
    wh.refresh(T3)
    wh.refresh(T2)  # finished runs are skipped
    assert wh.facts("fact_absences").count() == before
    with pytest.raises(ValueError):
        wh.refresh(dt.datetime(2024, 2, 15))
    # a run stopped after its dimension step leaves nothing visible and is redone in full
    root = W.fresh_store_root(spark, "resume")
    first = W.Warehouse(spark, scenario, root)
    first.refresh(T1)
    first._dimension("dim_employee", T2)
    resumed = W.Warehouse(spark, scenario, root)
    assert T2 not in resumed.store.finished_runs("fact_absences")
    resumed.refresh(T2)
    resumed.refresh(T3)
    cols = [c for c in W.FACT_COLUMNS["fact_absences"] if c != "fact_id"]
    a, b = resumed.facts("fact_absences").select(cols), wh.facts("fact_absences").select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert resumed.dimension("dim_employee").count() == wh.dimension("dim_employee").count()


def test_backfill_matches_runs(spark, scenario):
    inc = _incremental(spark, scenario)
    boot = W.Warehouse(spark, scenario)
    boot.refresh_all([T1, T2, T3])
    a, b = inc.report(), boot.report()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _dim(spark, rows):
    from plantilla.sources.schemas import SOURCE_SCHEMAS

    return spark.createDataFrame(rows, SOURCE_SCHEMAS["employees"])


def test_scd2_value_returns(spark):
    log = _dim(spark, [employee("E1", T1, dept="X"), employee("E1", T2, dept="Y"), employee("E1", T3, dept="X")])
    v = scd2_history(log, W.EMPLOYEE).orderBy("valid_from").collect()
    assert [r["department_id"] for r in v] == ["X", "Y", "X"]
    assert [r["valid_to"] for r in v] == [T2, T3, None]
    assert [r["is_current"] for r in v] == [False, False, True]


def test_scd2_untracked_change_waits_for_tracked_one(spark):
    log = _dim(spark, [
        employee("E1", T1, gender="Femenino"),
        employee("E1", T2, gender="Masculino"),
        employee("E1", T3, gender="Masculino", salary="150.00"),
    ])
    v = scd2_history(log, W.EMPLOYEE).orderBy("valid_from").collect()
    assert len(v) == 2
    assert (v[1]["gender"], str(v[1]["salary"]), v[1]["valid_from"]) == ("Masculino", "150.00", T3)


def test_scd2_null_safe_change(spark):
    log = _dim(spark, [employee("E1", T1, manager=None), employee("E1", T2, manager="E5"), employee("E1", T3, manager=None)])
    assert scd2_history(log, W.EMPLOYEE).count() == 3


def test_scd2_merge_rules(spark):
    spec = W.EMPLOYEE
    empty = W.Warehouse(spark, "/nonexistent").dimension("dim_employee")
    src1 = _dim(spark, [employee("E1", T1), employee("E2", T1)])
    r1 = scd2_merge(empty, src1, spec, T1, W.EMPLOYEE_ORDER)
    assert (r1.added, r1.closed) == (2, 0)
    # an empty source changes nothing; a missing key stays current
    r2 = scd2_merge(r1.dimension, src1.limit(0), spec, T2, W.EMPLOYEE_ORDER)
    assert (r2.added, r2.closed) == (0, 0)
    r3 = scd2_merge(r1.dimension, _dim(spark, [employee("E1", T2, salary="300.00")]), spec, T2, W.EMPLOYEE_ORDER)
    assert (r3.added, r3.closed) == (1, 1)
    current = {r["employee_id"] for r in r3.dimension.filter("is_current").collect()}
    assert current == {"E1", "E2"}
    assert r3.dimension.select("employee_sk").distinct().count() == 3
    with pytest.raises(ValueError):
        scd2_merge(r1.dimension, _dim(spark, [employee("E1", T2, salary="1.00"), employee("E1", T2, salary="2.00")]), spec, T2)


def test_absence_facts_by_month_match_day_by_day_count(spark):
    # made-up spells crossing a month end, a year end and a leap day
    abs_ = [
        absence(1, "E1", D(2024, 1, 30), D(2024, 2, 2), T1),
        absence(2, "E1", D(2023, 12, 30), D(2024, 1, 2), T1),
        absence(3, "E2", D(2024, 2, 28), D(2024, 3, 1), T1),
        absence(4, "E2", D(2024, 5, 5), D(2024, 5, 5), T2),
        absence(5, "E2", D(2024, 6, 1), None, T2),  # no end date: not a fact
    ]
    base = write_sources(spark, {"employees": [employee("E1", T1), employee("E2", T1)], "absences": abs_})
    facts = W.facts_absences(spark, base).collect()
    expected: dict = {}
    for f in facts:
        for n in range(f.total_days):
            day = f.date + dt.timedelta(days=n)
            key = (f.fact_id, day.replace(day=1))
            expected[key] = expected.get(key, 0) + 1
    got = {(r.fact_id, r.month): r.days for r in W.absence_facts_by_month(spark, base).collect()}
    assert got == expected
    assert len(facts) == 4 and len(got) == 7


@pytest.mark.parametrize("job", [W.facts_absences, W.facts_absences_by_employee_id, W.facts_reviews, W.facts_training])
def test_second_call_with_one_root_adds_nothing(spark, scenario, tmp_path, job):
    first = {tuple(r) for r in job(spark, scenario, str(tmp_path)).collect()}
    again = job(spark, scenario, str(tmp_path)).collect()
    assert {tuple(r) for r in again} == first
    assert len({r["fact_id"] for r in again}) == len(again) == len(first)


def test_unknown_absence_type_enters_at_every_run(spark):
    # made-up absence without a type: its match key equals nothing stored
    absences = [absence(1, "E1", D(2024, 1, 11), D(2024, 1, 12), T1, kind=None), absence(2, "E1", D(2024, 1, 3), D(2024, 1, 3), T3)]
    base = write_sources(spark, {"employees": [employee("E1", T1), employee("E2", T2)], "absences": absences})
    at_once, by_run = W.Warehouse(spark, base), W.Warehouse(spark, base)
    at_once.refresh_all([T1, T2, T3])
    by_run.refresh_all([T1, T2, T3], bootstrap=False)
    for wh in (at_once, by_run):
        assert sorted((r["date"].day, r["loaded_at"]) for r in wh.facts("fact_absences").collect()) == [(3, T3), (11, T1), (11, T2), (11, T3)]


def test_every_load_rejects_rows_that_differ_anywhere(spark):
    # made-up employee with two e-mail addresses in one extract
    clash = [employee("E1", T1), employee("E1", T2, email="a@x.example"), employee("E1", T2, email="b@x.example")]
    base = write_sources(spark, {"employees": clash})
    with pytest.raises(ValueError, match="E1"):
        W.Warehouse(spark, base).refresh_all()
    runs = W.Warehouse(spark, base)
    runs.refresh(T1)
    with pytest.raises(ValueError, match="E1"):
        runs.refresh(T2)


def test_later_run_adds_missing_days(spark, scenario, tmp_path):
    short = (D(2024, 1, 1), D(2024, 1, 10))
    W.Warehouse(spark, scenario, str(tmp_path), calendar_span=short).refresh(T1)
    wh = W.Warehouse(spark, scenario, str(tmp_path), calendar_span=(D(2024, 1, 5), D(2024, 1, 20)))
    wh.refresh(T2)
    assert sorted(r["date"] for r in wh.dim_date().collect()) == [D(2024, 1, d) for d in range(1, 21)]
    assert {r["rows_added"] for r in wh.report().filter("table_name = 'dim_date'").collect()} == {10}
