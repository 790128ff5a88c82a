"""Stored tables: any order of jobs on one folder, parts, merges, and what a run reads and writes."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from helpers import D, T1, T2, T3, absence, employee, enrollment, review, write_sources
from plantilla.operators.scd2 import reject_clashing_rows
from plantilla.operators import store as S
from plantilla.operators.store import BUCKETS, TableStore, bucket, fresh_store_root
from plantilla.plans import history
from plantilla.plans import warehouse as W

JOBS = {
    "absences": W.facts_absences,
    "by_employee": W.facts_absences_by_employee_id,
    "reviews": W.facts_reviews,
    "training": W.facts_training,
    "refresh": W.warehouse_refresh,
    "employees": W.scd2_employees,
}


def same(a, b, *ignored):
    columns = [c for c in a.columns if c not in ignored]
    return a.select(columns).exceptAll(b.select(columns)).isEmpty() and b.select(columns).exceptAll(a.select(columns)).isEmpty()


@pytest.fixture(scope="module")
def sources(spark):
    staff = [employee(f"E{i}", T1) for i in range(1, 5)] + [employee("E1", T2, salary="200.00"), employee("E9", T1)]
    away = [absence(i, f"E{i % 4 + 1}", D(2022 + i % 3, 5, i), D(2022 + i % 3, 5, i + 1), (T1, T2, T3)[i % 3]) for i in range(1, 13)]
    scores = [review(i, f"E{i % 4 + 1}", D(2023, 6, i), "3.50", (T1, T3)[i % 2]) for i in range(1, 9)]
    courses = [enrollment(f"E{i}", i, T2, "Completada", D(2023, 7, i), "80") for i in range(1, 5)]
    return write_sources(spark, {"employees": staff, "absences": away, "reviews": scores, "enrollments": courses})


def test_jobs_share_a_folder_in_any_order(spark, sources):
    alone = {name: job(spark, sources).cache() for name, job in JOBS.items()}
    orders = [["absences", "by_employee", "reviews", "refresh", "training"], ["employees", "training", "refresh", "by_employee", "absences"]]
    for order in orders:
        root = fresh_store_root(spark, "shared")
        for name in order:
            assert same(JOBS[name](spark, sources, root), alone[name], "fact_id", "employee_sk"), (order, name)


def test_tables_catch_up_with_runs_they_missed(spark, sources):
    """Reviews join after the second run and bind to the versions current at each of their own runs."""
    root = fresh_store_root(spark, "late")
    W.Warehouse(spark, sources, root).refresh_all([T1, T2], steps=("dim_employee", "fact_absences"))
    W.Warehouse(spark, sources, root).refresh_all([T1, T2, T3], bootstrap=False)
    for name, job in (("fact_reviews", W.facts_reviews), ("fact_absences", W.facts_absences), ("fact_training", W.facts_training)):
        assert same(W.Warehouse(spark, sources, root).facts(name), job(spark, sources), "fact_id")


def test_one_changed_employee_rewrites_one_bucket(spark, tmp_path):
    staff = [employee(f"E{i}", T1) for i in range(200)] + [employee("E7", T2, salary="200.00")]
    wh = W.Warehouse(spark, write_sources(spark, {"employees": staff}, str(tmp_path)))
    wh.refresh_all([T1, T2], bootstrap=False, steps=("dim_employee",))
    first, second = wh.store.commits("dim_employee")
    assert len(second.parts) == 1 and (first.top_key, second.top_key) == (200, 201)
    written = spark.read.parquet(second.path)
    assert 0 < written.count() < 200 * 4 / BUCKETS
    assert wh.dimension("dim_employee").count() == 201


def test_later_runs_read_stored_facts_of_their_years_only(spark, sources):
    wh = W.Warehouse(spark, sources)
    wh.refresh_all(steps=("dim_employee", "fact_absences"))
    facts = wh.facts("fact_absences", [2023])
    plan = facts._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "(part" in plan.split("PartitionFilters:")[1][:80]
    assert {r[0] for r in facts.select(F.year("date")).distinct().collect()} == {2023}


def test_many_small_commits_stay_cheap_to_read(spark, monkeypatch):
    monkeypatch.setattr(S, "MOST_FOLDERS", 3)
    store = TableStore(spark, fresh_store_root(spark, "small"))
    schema = spark.range(1).schema
    for i in range(9):
        store.append("numbers", spark.range(i, i + 1).coalesce(1), commit=False)
        store.merge_small("numbers", schema)
    store.commit()
    again = TableStore(spark, store.root)
    assert len(again.folders("numbers")) <= 3
    assert sorted(r[0] for r in again.read("numbers", schema).collect()) == list(range(9))


def test_replaced_parts_stay_replaced_after_a_merge(spark, monkeypatch):
    monkeypatch.setattr(S, "MOST_FOLDERS", 3)
    store = TableStore(spark, fresh_store_root(spark, "parts"))
    schema = spark.range(1).withColumn("version", F.lit(0)).schema
    by = bucket(["id"])
    store.replace("t", spark.range(100).withColumn("version", F.lit(0)), by=by)
    want = dict.fromkeys(range(100), 0)
    for version in range(1, 7):
        part = version % 3
        rows = store.read("t", schema, [part]).withColumn("version", F.lit(version))
        want |= {r["id"]: version for r in rows.collect()}
        store.replace("t", rows, by=by, parts=[part])
        store.merge_small("t", schema, by)
    assert {r["id"]: r["version"] for r in store.read("t", schema).collect()} == want
    assert store.read("t", schema).count() == 100


@pytest.mark.parametrize("order", list(itertools.permutations([T1, T2, T3]))[2:4])
def test_extracts_may_land_in_any_order(spark, tmp_path, order):
    rows = [absence(1, "E1", D(2024, 1, 1), D(2024, 1, day), at) for day, at in ((2, T1), (3, T2), (4, T3))]
    rows += [absence(10 + i, "E1", D(2024, 1, 1), D(2024, 1, 2), at) for i, at in enumerate((T1, T2, T3))]
    root = str(tmp_path / "mirror")
    for n in range(1, 4):
        base = write_sources(spark, {"absences": [r for r in rows if r[-1] in order[:n]]}, str(tmp_path / f"landed{n}"))
        copy = history.absences_current(spark, base, root)
    assert {(r["absence_id"], r["extracted_at"]) for r in copy.collect()} == {(1, T3), (10, T1), (11, T2), (12, T3)}


def test_rows_that_differ_in_the_place_of_a_null_clash(spark):
    log = spark.createDataFrame([("E1", T1, "D", None), ("E1", T1, None, "D")], "id string, extracted_at timestamp_ntz, a string, b string")
    with pytest.raises(ValueError):
        reject_clashing_rows(log, "id")
    reject_clashing_rows(log.limit(1).unionByName(log.limit(1)), "id")


def test_compaction_keeps_every_fact(spark, sources, monkeypatch):
    monkeypatch.setattr(W, "FACTS_PER_FILE", 3)
    root = fresh_store_root(spark, "compact")
    wh = W.Warehouse(spark, sources, root)
    wh.refresh_all([T1, T2], bootstrap=False, steps=("dim_employee", "fact_absences"))
    before = wh.facts("fact_absences").cache()
    assert before.count() > 0
    for row in wh.compact("fact_absences").collect():
        assert row["files_after"] <= -(-row["facts"] // 3)
    assert same(before, wh.facts("fact_absences"))
    # Later runs go on as if nothing had happened, and the job covers all three tables.
    rows = W.compact_fact_tables(spark, sources, root).collect()
    assert {r["table_name"] for r in rows} == set(W.FACT_SCHEMAS)
    assert same(W.Warehouse(spark, sources, root).facts("fact_absences"), W.facts_absences(spark, sources), "fact_id")
