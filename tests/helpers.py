"""Small source tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from plantilla.sources.schemas import SOURCE_SCHEMAS

T1 = dt.datetime(2024, 1, 1, 1, 0)
T2 = dt.datetime(2024, 2, 1, 1, 0)
T3 = dt.datetime(2024, 3, 1, 1, 0)
D = dt.date


def write_sources(spark, tables: dict[str, list[tuple]], base: str | None = None) -> str:
    """Write the given rows (in declared column order) as ``<name>.parquet``; other tables empty."""
    base = base or tempfile.mkdtemp(prefix="plantilla-src-")
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def employee(eid, at, salary="100.00", dept="D1", office="O1", manager=None, gender="Femenino", first="Ana", last="Ruiz Gil",
             hire=D(2020, 1, 1), birth=D(1990, 5, 5), email=None, position=1):
    return (eid, first, last, birth, gender, None, email or f"{eid.lower()}@empresa.example", None, hire, dept, position,
            Decimal(salary), manager, office, at)


_AT_EXTRACT = object()


def absence(aid, eid, start, end, at, kind="Enfermedad", justified=True, recorded=_AT_EXTRACT, total=None):
    days = (end - start).days + 1 if end is not None else None
    rec = at if recorded is _AT_EXTRACT else recorded
    return (aid, eid, kind, start, end, total if total is not None else days, justified, None, rec, at)


def review(rid, eid, when, score, at, reviewer="E9"):
    return (rid, eid, when, Decimal(score), reviewer, None, at, at)


def enrollment(eid, cid, at, status="En Curso", completed=None, score=None):
    return (eid, cid, Decimal(score) if score is not None else None, completed, status, None, at)
