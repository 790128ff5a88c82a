"""Declared schemas, keys and row rules of the eight source tables.

Six tables are extract logs: every row is the full state of one source record
at ``extracted_at``.  ``positions`` and ``courses`` are plain tables.

The rule tables below restate the source database's declarations: required
columns (NOT NULL), declared text lengths (VARCHAR(n)) and value checks
(CHECK constraints).  A check that evaluates to NULL passes, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, B = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType(), BooleanType()
MONEY = DecimalType(10, 2)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "offices": _schema(
        ("office_code", S), ("name", S), ("city", S), ("country", S), ("region", S),
        ("postal_code", S), ("phone", S), ("address", S), ("extracted_at", TS),
    ),
    "departments": _schema(
        ("department_id", S), ("name", S), ("description", S), ("office_code", S), ("extracted_at", TS),
    ),
    "positions": _schema(
        ("position_id", I), ("name", S), ("salary_level", S), ("min_salary", MONEY), ("max_salary", MONEY),
    ),
    "employees": _schema(
        ("employee_id", S), ("first_name", S), ("last_name", S), ("birth_date", D), ("gender", S),
        ("marital_status", S), ("email", S), ("phone", S), ("hire_date", D), ("department_id", S),
        ("position_id", I), ("salary", MONEY), ("manager_id", S), ("office_code", S), ("extracted_at", TS),
    ),
    "absences": _schema(
        ("absence_id", L), ("employee_id", S), ("absence_type", S), ("start_date", D), ("end_date", D),
        ("total_days", I), ("justified", B), ("comments", S), ("recorded_at", TS), ("extracted_at", TS),
    ),
    "reviews": _schema(
        ("review_id", L), ("employee_id", S), ("review_date", D), ("score", DecimalType(3, 2)),
        ("reviewer_id", S), ("comments", S), ("recorded_at", TS), ("extracted_at", TS),
    ),
    "courses": _schema(
        ("course_id", L), ("name", S), ("description", S), ("provider", S), ("cost", MONEY),
        ("start_date", D), ("end_date", D), ("duration_days", I),
    ),
    "enrollments": _schema(
        ("employee_id", S), ("course_id", L), ("score", DecimalType(5, 2)), ("completed_on", D),
        ("status", S), ("comments", S), ("extracted_at", TS),
    ),
}

# Departures come from another system; none of the source database's rules cover them.
TERMINATIONS = _schema(
    ("termination_id", L), ("employee_id", S), ("last_day", D), ("reason", S), ("recorded_at", TS), ("extracted_at", TS),
)

# Record key of each table.
SOURCE_KEYS: dict[str, list[str]] = {
    "offices": ["office_code"],
    "departments": ["department_id"],
    "positions": ["position_id"],
    "employees": ["employee_id"],
    "absences": ["absence_id"],
    "reviews": ["review_id"],
    "courses": ["course_id"],
    "enrollments": ["employee_id", "course_id"],
}

# Tables delivered as logs of extracts (one row per record and extract time).
EXTRACT_LOGS = ("offices", "departments", "employees", "absences", "reviews", "enrollments")

# NOT NULL columns of the source database.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "offices": ["office_code", "name", "city", "country", "region", "postal_code", "phone", "address"],
    "departments": ["department_id", "name", "office_code"],
    "positions": ["position_id", "name", "salary_level", "min_salary", "max_salary"],
    "employees": [
        "employee_id", "first_name", "last_name", "birth_date", "email", "hire_date",
        "department_id", "position_id", "salary", "office_code",
    ],
    "absences": ["absence_id", "employee_id", "absence_type", "start_date", "end_date"],
    "reviews": ["review_id", "employee_id", "review_date", "score", "reviewer_id"],
    "courses": ["course_id", "name", "start_date", "end_date"],
    "enrollments": ["employee_id", "course_id", "status"],
}

# Declared VARCHAR lengths, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "offices": {
        "office_code": 20, "name": 100, "city": 50, "country": 50, "region": 50,
        "postal_code": 20, "phone": 20, "address": 100,
    },
    "departments": {"department_id": 20, "name": 50, "office_code": 20},
    "positions": {"name": 50, "salary_level": 20},
    "employees": {
        "employee_id": 20, "first_name": 100, "last_name": 100, "gender": 20, "marital_status": 50,
        "email": 100, "phone": 20, "department_id": 20, "manager_id": 20, "office_code": 20,
    },
    "absences": {"employee_id": 20, "absence_type": 100},
    "reviews": {"employee_id": 20, "reviewer_id": 20},
    "courses": {"name": 150, "provider": 100},
    "enrollments": {"employee_id": 20, "status": 20},
}


def check_rules() -> dict[str, list[tuple[str, Column]]]:
    """CHECK constraints per table as (rule name, predicate); NULL passes."""
    return {
        "positions": [("max_salary >= min_salary", F.col("max_salary") >= F.col("min_salary"))],
        "absences": [("end_date >= start_date", F.col("end_date") >= F.col("start_date"))],
        "reviews": [("score between 1 and 5", F.col("score").between(1, 5))],
        "courses": [("end_date >= start_date", F.col("end_date") >= F.col("start_date"))],
        "enrollments": [("score between 0 and 100", F.col("score").between(0, 100))],
    }


def row_key(table: str) -> Column:
    """The record key rendered as text; composite keys are joined with '|'."""
    cols = [F.col(c).cast("string") for c in SOURCE_KEYS[table]]
    return cols[0] if len(cols) == 1 else F.concat_ws("|", *cols)
