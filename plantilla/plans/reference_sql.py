"""Loads the DuckDB reference SQL files kept beside the jobs (``plans/sql/<job>.sql``).

Each file states, over the source tables registered as views under their
names, what one job returns; the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
