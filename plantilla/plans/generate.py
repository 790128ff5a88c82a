"""Repeatable synthetic HR data, generated as distributed Spark jobs.

Every random draw is a hash of (seed, column tag, row number), so the same
seed yields the same rows at any partitioning and input order.  Parents are
picked by ordinal: parent keys are ranked once (``assign_keys``) and a draw
``floor(u * count)`` is joined to that rank, an equi-join that Spark plans
like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.keys import assign_keys
from plantilla.operators.tables import insert_if_absent
from plantilla.sources.extracts import SourceTables

# Word lists for generated people (invented, Spanish-flavoured).
FIRST_NAMES = [
    "Lucía", "Martín", "Sofía", "Mateo", "Valentina", "Hugo", "Julia", "Daniel", "Paula", "Álvaro",
    "Carmen", "Pablo", "Elena", "Sergio", "Irene", "Andrés", "Nuria", "Javier", "Inés", "Tomás",
]
LAST_NAMES = [
    "García", "Fernández", "López", "Martínez", "Sánchez", "Pérez", "Gómez", "Díaz", "Ruiz", "Hernández",
    "Jiménez", "Moreno", "Muñoz", "Álvarez", "Romero", "Navarro", "Torres", "Domínguez", "Vázquez", "Ramos",
]
GENDERS = ["Femenino", "Masculino"]
MARITAL_STATUSES = ["Soltero", "Casado", "Divorciado"]
ABSENCE_TYPES = ["Vacaciones", "Enfermedad", "Permiso Personal", "Licencia Médica"]
ENROLLMENT_STATUSES = ("Completada", "En Curso")

_SCALE = float(1 << 53)


def uniform(seed: int, tag: str, row: Column) -> Column:
    """A repeatable draw in [0, 1) from (seed, tag, row)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), row)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def draw_int(seed: int, tag: str, row: Column, n: int | Column) -> Column:
    """A repeatable integer in [0, n)."""
    count = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, tag, row) * count).cast("long")


def _pick(values: list[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx % len(values) + 1).cast("int"))


def ranked(df: DataFrame, key: str, name: str = "_ord") -> tuple[DataFrame, int]:
    """Parent keys with a 0-based ordinal in key order, and their count."""
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    out = assign_keys(keys, [key], name, start=-1)
    return out, out.count()


def _by_ordinal(rows: DataFrame, parents: DataFrame, draw: Column, key: str, alias: str) -> DataFrame:
    p = parents.select(F.col("_ord").alias(f"_o_{alias}"), F.col(key).alias(alias))
    return rows.withColumn(f"_o_{alias}", draw).join(p, f"_o_{alias}").drop(f"_o_{alias}")


def generate_employees(spark: SparkSession, base_dir: str, n: int = 60, seed: int = 42) -> DataFrame:
    """``n`` employees whose department, office and position come from the current catalogues."""
    src = SourceTables(spark, base_dir)
    depts, nd = ranked(src.current("departments"), "department_id")
    offices, no = ranked(src.current("offices"), "office_code")
    # A position may have the two ends of its band swapped.
    ends = (F.least("min_salary", "max_salary").alias("min_salary"), F.greatest("min_salary", "max_salary").alias("max_salary"))
    bands = src.positions.select("position_id", *ends)
    positions, np_ = ranked(bands, "position_id")
    if min(nd, no, np_) == 0:
        raise ValueError("generating employees needs departments, offices and positions")
    i = F.col("id")
    base = spark.range(1, n + 1)
    first = _pick(FIRST_NAMES, i - 1)
    last = F.concat_ws(" ", _pick(LAST_NAMES, draw_int(seed, "last1", i, len(LAST_NAMES))), _pick(LAST_NAMES, draw_int(seed, "last2", i, len(LAST_NAMES))))
    rows = base.select(
        "id",
        F.format_string("EMP%04d", i).alias("employee_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.date_add(F.to_date(F.lit("1970-01-01")), draw_int(seed, "birth", i, 15000).cast("int")).alias("birth_date"),
        _pick(GENDERS, i - 1).alias("gender"),
        _pick(MARITAL_STATUSES, i - 1).alias("marital_status"),
        F.format_string("+34 6%08d", draw_int(seed, "phone", i, 100_000_000)).alias("phone"),
        F.date_add(F.to_date(F.lit("2016-01-01")), draw_int(seed, "hire", i, 3000).cast("int")).alias("hire_date"),
    ).withColumn(
        "email",
        F.lower(F.concat(F.col("first_name"), F.lit("."), F.regexp_replace(F.col("last_name"), " ", "."), F.lit("."), F.col("id").cast("string"), F.lit("@empresa.example"))),
    )
    rows = _by_ordinal(rows, depts, draw_int(seed, "dept", i, nd), "department_id", "department_id")
    rows = _by_ordinal(rows, offices, draw_int(seed, "office", i, no), "office_code", "office_code")
    rows = _by_ordinal(rows, positions, draw_int(seed, "position", i, np_), "position_id", "position_id")
    band = bands.select("position_id", "min_salary", "max_salary")
    rows = rows.join(band, "position_id")
    span = (F.col("max_salary") - F.col("min_salary")) * 100
    cents = F.floor(uniform(seed, "salary", i) * (span + 1))
    salary = (F.col("min_salary") + cents / 100).cast("decimal(10,2)")
    return rows.select(
        "employee_id", "first_name", "last_name", "birth_date", "gender", "marital_status", "email", "phone",
        "hire_date", "department_id", F.col("position_id").cast("int").alias("position_id"), salary.alias("salary"),
        F.lit(None).cast("string").alias("manager_id"), "office_code",
    )


def assign_managers(spark: SparkSession, base_dir: str, seed: int = 42, pool: int = 8) -> DataFrame:
    """The ``pool`` lowest employee ids have no manager; everyone else gets one of them."""
    emp = SourceTables(spark, base_dir).employees.select("employee_id")
    # A top-k of size ``pool``: a bounded frame, safe to broadcast.
    heads = emp.orderBy("employee_id").limit(pool)
    head_ord = assign_keys(heads, ["employee_id"], "_ord", start=-1)
    k = head_ord.count()
    others = emp.join(heads, "employee_id", "left_anti")
    draw = draw_int(seed, "manager", F.xxhash64("employee_id"), k)
    chosen = others.withColumn("_ord", draw).join(
        F.broadcast(head_ord.select("_ord", F.col("employee_id").alias("manager_id"))), "_ord"
    ).drop("_ord")
    return heads.select("employee_id", F.lit(None).cast("string").alias("manager_id")).unionByName(chosen)


def generate_absences(spark: SparkSession, base_dir: str, n: int = 140, seed: int = 42) -> DataFrame:
    """``n`` absences of current employees: four types, 2 to 8 days, about 75% justified."""
    emp, ne = ranked(SourceTables(spark, base_dir).employees, "employee_id")
    if ne == 0:
        raise ValueError("generating absences needs employees")
    i = F.col("id")
    rows = spark.range(1, n + 1).select(
        F.col("id").alias("absence_id"), "id",
        _pick(ABSENCE_TYPES, draw_int(seed, "type", i, len(ABSENCE_TYPES))).alias("absence_type"),
        F.date_add(F.to_date(F.lit("2023-01-01")), draw_int(seed, "start", i, 730).cast("int")).alias("start_date"),
        (F.lit(2) + draw_int(seed, "days", i, 7)).cast("int").alias("total_days"),
        (uniform(seed, "justified", i) < 0.75).alias("justified"),
    )
    rows = _by_ordinal(rows, emp, draw_int(seed, "employee", i, ne), "employee_id", "employee_id")
    return rows.select(
        "absence_id", "employee_id", "absence_type", "start_date",
        F.date_add("start_date", F.col("total_days") - 1).alias("end_date"), "total_days", "justified",
    )


def generate_reviews(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """One review per current employee, each written by a different employee."""
    emp, ne = ranked(SourceTables(spark, base_dir).employees, "employee_id")
    o = F.col("_ord")
    rows = emp.select(
        (o + 1).cast("long").alias("review_id"), "employee_id", "_ord",
        ((F.lit(100) + draw_int(seed, "score", o, 401)) / 100).cast("decimal(3,2)").alias("score"),
        F.date_add(F.to_date(F.lit("2023-01-01")), draw_int(seed, "date", o, 730).cast("int")).alias("review_date"),
    )
    if ne < 2:
        return rows.select("review_id", "employee_id", F.lit(None).cast("string").alias("reviewer_id"), "score", "review_date")
    # another employee: ordinal (i + 1 + h % (n - 1)) % n is never i
    other = F.pmod(o + 1 + draw_int(seed, "reviewer", o, ne - 1), F.lit(ne))
    reviewers = emp.select(F.col("_ord").alias("_r"), F.col("employee_id").alias("reviewer_id"))
    return rows.withColumn("_r", other).join(reviewers, "_r").select(
        "review_id", "employee_id", "reviewer_id", "score", "review_date"
    )


def generate_enrollments(spark: SparkSession, base_dir: str, attempts: int = 100, seed: int = 42) -> DataFrame:
    """Enrollment attempts of random employees in random courses; the first attempt per pair is kept."""
    src = SourceTables(spark, base_dir)
    emp, ne = ranked(src.employees, "employee_id")
    courses, nc = ranked(src.courses, "course_id")
    if ne == 0 or nc == 0:
        raise ValueError("generating enrollments needs employees and courses")
    a = F.col("id")
    rows = spark.range(1, attempts + 1).select(
        "id",
        F.when(uniform(seed, "dated", a) < 0.8, F.date_add(F.to_date(F.lit("2022-01-01")), draw_int(seed, "completed", a, 1200).cast("int"))).alias("completed_on"),
        F.when(uniform(seed, "scored", a) < 0.8, ((F.lit(6000) + draw_int(seed, "score", a, 4001)) / 100)).cast("decimal(5,2)").alias("score"),
        F.when(uniform(seed, "status", a) < 0.8, F.lit(ENROLLMENT_STATUSES[0])).otherwise(F.lit(ENROLLMENT_STATUSES[1])).alias("status"),
    )
    rows = _by_ordinal(rows, emp, draw_int(seed, "employee", a, ne), "employee_id", "employee_id")
    rows = _by_ordinal(rows, courses, draw_int(seed, "course", a, nc), "course_id", "course_id")
    empty = spark.createDataFrame([], "employee_id string, course_id bigint")
    first = insert_if_absent(empty, rows, ["employee_id", "course_id"], ["id"])
    return first.select("employee_id", F.col("course_id").cast("long"), "score", "completed_on", "status")
