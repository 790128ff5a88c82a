"""Mirrors, ledger, timeline, reconciliation, scorecard and audits on small made-up histories."""

from __future__ import annotations

import datetime as dt

from helpers import D, T1, T2, T3, absence, employee, write_sources

from plantilla.plans import calendar, history, kpis, workforce
from plantilla.sources.extracts import SourceTables

EMPLOYEES = [employee("E1", T1), employee("E1", T3, salary="200.00"), employee("E2", T2, dept="D2", office="O2")]
ABSENCES = [
    absence(1, "E1", D(2024, 1, 2), D(2024, 1, 3), T1),
    absence(1, "E1", D(2024, 1, 2), D(2024, 1, 5), T2),  # corrected
    absence(1, "E1", D(2024, 1, 2), D(2024, 1, 1), T3),  # no longer valid
    absence(2, "E2", D(2024, 1, 9), D(2024, 1, 9), T2),
    absence(2, "E2", D(2024, 1, 9), D(2024, 1, 9), T3),  # sent again
]


def before(rows: list[tuple], last: dt.datetime) -> list[tuple]:
    return [r for r in rows if r[-1] <= last]


def test_mirror_takes_up_a_later_extract(spark, tmp_path):
    root = str(tmp_path)
    for last in (T1, T2, T2, T3):
        base = write_sources(spark, {"employees": before(EMPLOYEES, last), "absences": before(ABSENCES, last)})
        for job, current in ((history.employees_current, "employees"), (history.absences_current, "absences")):
            held, source = job(spark, base, root), SourceTables(spark, base).current(current)
            assert {tuple(r) for r in held.collect()} == {tuple(r) for r in source.collect()}


def test_ledger_grows_extract_by_extract(spark, tmp_path):
    for last in (T1, T2, T3, T3):
        base = write_sources(spark, {"absences": before(ABSENCES, last)})
        ledger = history.absence_ledger(spark, base, str(tmp_path))
    entries = sorted((r["run_ts"], r["absence_id"], r["entry"], r["days"]) for r in ledger.collect())
    assert entries == [(T1, 1, 1, 2), (T2, 1, -1, 2), (T2, 1, 1, 4), (T2, 2, 1, 1), (T3, 1, -1, 4)]


def test_calendar_takes_up_a_later_extract(spark, tmp_path):
    for last in (T1, T3, T3):
        base = write_sources(spark, {"absences": before(ABSENCES, last)})
        found = calendar.calendar_extend(spark, base, str(tmp_path)).collect()
    added = {r["date"].day: r["added_at"] for r in found}
    assert len(found) == 9 and {day for day, at in added.items() if at == T1} == {2, 3} and added[1] == T3


def test_timeline_is_cut_by_every_version(spark):
    departments = [("D1", "Ventas", None, "O1", T1), ("D1", "Ventas Global", None, "O1", T2)]
    offices = [("O1", "Oficina", "Lima", "Peru", "", "", "", "", T1), ("O1", "Oficina", "Quito", "Ecuador", "", "", "", "", T3)]
    base = write_sources(spark, {"employees": EMPLOYEES, "departments": departments, "offices": offices})
    rows = sorted(tuple(r[c] for c in ("employee_id", "valid_from", "valid_to", "department_name", "city")) for r in history.employee_timeline(spark, base).collect())
    assert rows == [
        ("E1", T1, T2, "Ventas", "Lima"), ("E1", T2, T3, "Ventas Global", "Lima"), ("E1", T3, None, "Ventas Global", "Quito"),
        ("E2", T2, None, None, None),
    ]


def test_reconciliation_names_every_difference(spark):
    base = write_sources(spark, {"employees": EMPLOYEES, "absences": [*ABSENCES, absence(3, "E9", D(2024, 1, 4), D(2024, 1, 4), T1)]})
    found = {(r["employee_id"], r["total_days"], r["source_rows"], r["fact_rows"], r["problem"]) for r in history.absence_fact_reconciliation(spark, base).collect()}
    assert found == {("E1", 2, 0, 1, "obsolete"), ("E1", 4, 0, 1, "obsolete"), ("E1", 0, 1, 0, "missing"), ("E9", 1, 1, 0, "missing")}


def test_scorecard_agrees_with_its_parts(spark, sf001, tmp_path):
    card = kpis.department_scorecard(spark, sf001, str(tmp_path)).toPandas()
    assert len(card) == len(card.drop_duplicates(["department_id", "month"]))
    turnover = kpis.turnover_by_department(spark, sf001).toPandas()
    assert card["leavers"].sum() == turnover["leavers"].sum()
    again = kpis.department_scorecard(spark, sf001, str(tmp_path))
    assert again.count() == len(card)


def test_rise_from_no_salary_has_no_percentage(spark):
    base = write_sources(spark, {"employees": [employee("E1", T1, salary="0.00"), employee("E1", T2, salary="10.00")]})
    assert [r["change_pct"] for r in workforce.salary_change_events(spark, base).collect()] == [None]
