"""Generic operators checked against small brute-force computations."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plantilla.functions.dates import inclusive_days, weekdays_between, whole_years_between
from plantilla.operators.calendar import calendar
from plantilla.operators.hierarchy import cycles_from_walks, subtree_sizes, walk_to_top
from plantilla.operators.intervals import merge_spells, overlap_counts, split_by_month
from plantilla.operators.keys import assign_keys, with_previous
from plantilla.operators.tables import insert_if_absent, update_from, with_defaults

D = dt.date


def test_calendar_day_attributes(spark):
    row = calendar(spark, D(2024, 5, 5), D(2024, 5, 5)).first()
    assert (row.month_name, row.day_name, row.iso_weekday, row.is_weekend, row.quarter) == ("May      ", "Sunday   ", 7, True, 2)


def test_calendar_ranges(spark):
    full = calendar(spark, D(2018, 1, 1), D(2026, 12, 31))
    assert full.count() == 3287
    assert calendar(spark, D(2020, 2, 29), D(2020, 2, 29)).count() == 1
    extra = calendar(spark, D(2026, 12, 1), D(2027, 1, 10), existing=full)
    assert extra.count() == 10
    assert calendar(spark, None, D(2020, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        calendar(spark, D(2020, 1, 2), D(2020, 1, 1))


def test_inclusive_days(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 1)), (D(2024, 2, 28), D(2024, 3, 1)), (None, D(2024, 1, 1))], "s date, e date")
    assert [r[0] for r in df.select(inclusive_days("s", "e")).collect()] == [1, 3, None]


def test_weekdays_and_years_match_brute_force(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(200):
        s = D(2020, 1, 1) + dt.timedelta(days=rng.randrange(2000))
        pairs.append((s, s + dt.timedelta(days=rng.randrange(60))))
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(weekdays_between("s", "e")).collect()]
    want = [sum(1 for k in range((e - s).days + 1) if (s + dt.timedelta(days=k)).isoweekday() <= 5) for s, e in pairs]
    assert got == want
    ages = spark.createDataFrame([(D(2000, 1, 1),), (D(2000, 1, 2),), (D(2004, 2, 29),)], "b date")
    assert [r[0] for r in ages.select(whole_years_between("b", F.lit(D(2025, 1, 1)))).collect()] == [25, 24, 20]


def _random_spells(n=300, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        emp = "HOT" if rng.random() < 0.4 else f"E{rng.randrange(12)}"
        s = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(120))
        rows.append((i, emp, s, s + dt.timedelta(days=rng.randrange(10))))
    return rows


def test_merge_and_overlaps_match_brute_force(spark):
    rows = _random_spells()
    df = spark.createDataFrame(rows, "absence_id long, employee_id string, start_date date, end_date date")
    got = {(r.employee_id, r.episode_start, r.episode_end, r.spells, r.days) for r in merge_spells(df, ["employee_id"]).collect()}
    want = set()
    for emp in {r[1] for r in rows}:
        spells = sorted((s, e) for _, m, s, e in rows if m == emp)
        cur = None
        for s, e in spells:
            if cur and s <= cur[1] + dt.timedelta(days=1):
                cur = (cur[0], max(cur[1], e), cur[2] + 1)
            else:
                if cur:
                    want.add((emp, cur[0], cur[1], cur[2], (cur[1] - cur[0]).days + 1))
                cur = (s, e, 1)
        want.add((emp, cur[0], cur[1], cur[2], (cur[1] - cur[0]).days + 1))
    assert got == want
    over = {r.absence_id: r.overlaps for r in overlap_counts(df, ["employee_id"], "absence_id").collect()}
    for i, m, s, e in rows:
        n = sum(1 for j, m2, s2, e2 in rows if j != i and m2 == m and s <= e2 and s2 <= e)
        assert over[i] == n


def test_split_by_month(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 30), D(2024, 3, 2))], "id long, s date, e date")
    got = sorted((r.month, r.days) for r in split_by_month(df, "s", "e").collect())
    assert got == [(D(2024, 1, 1), 2), (D(2024, 2, 1), 29), (D(2024, 3, 1), 2)]


@pytest.mark.parametrize("parts", [1, 8])
def test_assign_keys_dense_and_partition_independent(spark, parts):
    ids = [f"K{rng:05d}" for rng in random.Random(1).sample(range(100000), 500)]
    df = spark.createDataFrame([(i,) for i in ids], "k string").repartition(parts)
    got = {r.k: r.sk for r in assign_keys(df, ["k"], "sk", start=10).collect()}
    assert got == {k: 10 + n for n, k in enumerate(sorted(ids), start=1)}


@pytest.mark.parametrize("parts", [1, 8])
def test_with_previous_matches_lag_with_a_hot_group(spark, parts):
    rng = random.Random(7)
    # one key holds most rows, so range partitioning must split it; a NULL key and NULL values included
    rows = [("HOT" if rng.random() < 0.7 else rng.choice(["A", "B", None]), n, rng.choice([None, rng.randint(0, 9)])) for n in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(3)
    got = {(r.k, r.t): r.previous_v for r in with_previous(df, ["k"], ["t"], ["v"], num_partitions=parts).collect()}
    expected, last = {}, {}
    for k, t, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        expected[(k, t)] = last.get(k)
        last[k] = v
    assert got == expected and len(got) == len(rows)


def test_insert_if_absent_first_row_wins(spark):
    target = spark.createDataFrame([("A", 1)], "k string, v int")
    rows = spark.createDataFrame([("A", 9), ("B", 2), ("B", 3)], "k string, v int")
    got = insert_if_absent(target, rows, ["k"], ["v"]).collect()
    assert [(r.k, r.v) for r in got] == [("B", 2)]


def test_update_from_sets_nulls(spark):
    target = spark.createDataFrame([("A", 1, "x"), ("B", 2, "y")], "k string, v int, m string")
    source = spark.createDataFrame([("A", None, None), ("C", 5, "z")], "k string, v int, m string")
    got = sorted((r.k, r.v, r.m) for r in update_from(target, source, ["k"], ["v", "m"]).collect())
    assert got == [("A", None, None), ("B", 2, "y")]


def test_with_defaults_only_fills_omitted_columns(spark):
    schema = spark.createDataFrame([], "k int, t timestamp_ntz").schema
    now = F.lit(dt.datetime(2025, 1, 1, 1)).cast("timestamp_ntz")
    omitted = with_defaults(spark.createDataFrame([(1,)], "k int"), schema, {"t": now}).first()
    explicit = with_defaults(spark.createDataFrame([(2, None)], "k int, t timestamp_ntz"), schema, {"t": now}).first()
    assert omitted.t == dt.datetime(2025, 1, 1, 1) and explicit.t is None


def test_hierarchy_walks(spark):
    # made-up hierarchy: a tree under T, a self-manager S, a loop L1 -> L2 -> L1 with X leading into it,
    # and B pointing at an unknown manager
    links = [("T", None), ("A", "T"), ("C", "A"), ("S", "S"), ("L1", "L2"), ("L2", "L1"), ("X", "L1"), ("B", "NOPE")]
    emp = spark.createDataFrame(links, "employee_id string, manager_id string")
    walks = {r.employee_id: r for r in walk_to_top(emp).collect()}
    assert (walks["C"].status, walks["C"].depth, walks["C"].top_id, walks["C"].chain) == ("ok", 2, "T", ["A", "T"])
    assert (walks["T"].status, walks["T"].depth, walks["T"].chain) == ("ok", 0, [])
    assert (walks["B"].status, walks["B"].depth, walks["B"].chain) == ("broken", 0, ["NOPE"])
    assert (walks["S"].status, walks["S"].chain) == ("cycle", ["S"])
    assert (walks["X"].status, walks["X"].chain) == ("cycle", ["L1", "L2", "L1"])
    cycles = {tuple(r.members): r.size for r in cycles_from_walks(walk_to_top(emp)).collect()}
    assert cycles == {("S",): 1, ("L1", "L2"): 2}
    sizes = {r.employee_id: (r.direct_reports, r.total_reports) for r in subtree_sizes(walk_to_top(emp), emp).collect()}
    assert sizes == {"T": (1, 2), "A": (1, 1)}


def test_shuffle_partitions_follow_input_size():
    from plantilla.session import PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(1000 * PARTITION_BYTES + 1) == 1001
    assert shuffle_partitions_for(100 * 2**40) == 409_600
