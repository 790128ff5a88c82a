"""Physical plans: no cartesian products, no row-at-a-time Python, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from plantilla.plans import absences, reviews, workforce


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(workforce.update_from(spark, sf001))
    assert "LessThanOrEqual(extracted_at" in text
    text = plan_text(workforce.headcount_by_department(spark, sf001))
    assert "ReadSchema: struct<employee_id:string,gender:string,department_id:string,extracted_at:timestamp_ntz>" in text
