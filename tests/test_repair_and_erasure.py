"""Late extracts and erased people in a stored warehouse, on small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import D, T1, T2, T3, absence, employee, write_sources

from plantilla.plans import history
from plantilla.plans.erasure import erase_former_employees
from plantilla.plans.warehouse import Warehouse, repair_dimensions, scd2_employees

T4 = dt.datetime(2024, 4, 1, 1, 0)
EMPLOYEES = [
    # E1's raise is known from the late extract already, E2's was taken back, E3 first appears in it.
    employee("E1", T1), employee("E1", T2, salary="200.00"), employee("E1", T3, salary="200.00"), employee("E1", T4, salary="300.00"),
    employee("E2", T1), employee("E2", T2, salary="200.00"), employee("E2", T3),
    employee("E3", T2),
    employee("E4", T1), employee("E4", T2), employee("E4", T3),
]


def versions(dimension) -> dict:
    return {(r["employee_id"], r["valid_from"]): (r["employee_sk"], r["valid_to"], str(r["salary"])) for r in dimension.collect()}


def test_late_extract_repairs_the_dimension(spark, tmp_path):
    root = str(tmp_path)
    before = versions(scd2_employees(spark, write_sources(spark, {"employees": [r for r in EMPLOYEES if r[-1] != T2]}), root))
    base = write_sources(spark, {"employees": EMPLOYEES})
    changes = {tuple(r)[1:] for r in repair_dimensions(spark, base, root).collect()}
    assert changes == {
        ("E1", T1, "changed", T3, T2), ("E1", T2, "added", None, T4), ("E1", T3, "removed", T4, None),
        ("E2", T1, "changed", None, T2), ("E2", T2, "added", None, T3), ("E2", T3, "added", None, None),
        ("E3", T2, "added", None, None),
    }
    after = versions(Warehouse(spark, base, root).dimension("dim_employee"))
    fresh = versions(scd2_employees(spark, base))
    assert {k: v[1:] for k, v in after.items()} == {k: v[1:] for k, v in fresh.items()}
    # The version that merely starts earlier keeps its key, as do all that were there before.
    assert after["E1", T2][0] == before["E1", T3][0]
    assert all(after[k][0] == before[k][0] for k in after.keys() & before.keys())
    assert len({v[0] for v in after.values()}) == len(after)
    assert repair_dimensions(spark, base, root).count() == 0
    assert versions(scd2_employees(spark, base, root)) == after


def leavers(spark, base: str) -> str:
    from plantilla.sources.schemas import TERMINATIONS

    rows = [(1, "E1", D(2023, 5, 5), None, T1, T1), (2, "E2", D(2024, 5, 5), None, T1, T1)]
    spark.createDataFrame(rows, TERMINATIONS).write.parquet(f"{base}/terminations.parquet")
    return base


@pytest.mark.parametrize("stored", [False, True])
def test_erased_people_stay_erased(spark, tmp_path, stored):
    absences = [(*absence(i, eid, D(2023, 1, 2), D(2023, 1, 3), T1)[:7], "nota", T1, T1) for i, eid in enumerate(("E1", "E1", "E2"))]
    base = leavers(spark, write_sources(spark, {"employees": EMPLOYEES, "absences": absences}))
    old, new = str(tmp_path / "old") if stored else None, str(tmp_path / "new")
    found = {tuple(r) for r in erase_former_employees(spark, base, old, new).collect()}
    assert found == {("E1", "dim_employee", 3), ("E1", "employees_current", 1), ("E1", "absences_current", 2)}
    if stored:
        keys = {k: v[0] for k, v in versions(Warehouse(spark, base, old).dimension("dim_employee")).items()}
        assert {k: v[0] for k, v in versions(Warehouse(spark, base, new).dimension("dim_employee")).items()} == keys

    # E1's name is corrected in a later extract, which neither shows it nor opens a version.
    later = employee("E1", dt.datetime(2024, 5, 1, 1), salary="300.00", first="Eva")
    base = leavers(spark, write_sources(spark, {"employees": [*EMPLOYEES, later], "absences": absences}))
    people = scd2_employees(spark, base, new).collect()
    assert len([r for r in people if r["employee_id"] == "E1"]) == 3
    for row in [*people, *history.employees_current(spark, base, new).collect()]:
        assert (row["first_name"] is None) == (row["birth_date"] is None) == (row["employee_id"] == "E1")
    assert {r["employee_id"]: r["comments"] for r in history.absences_current(spark, base, new).collect()} == {"E1": None, "E2": "nota"}
    assert Warehouse(spark, base, new).refresh_all().count() > 0
    assert erase_former_employees(spark, base, new, str(tmp_path / "again")).count() == 0
