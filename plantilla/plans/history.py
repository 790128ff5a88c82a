"""Jobs over recorded history: mirrors of the sources, the employee timeline, and the absence ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.operators.erasure import erased_people
from plantilla.operators.facts import as_of_version
from plantilla.operators.store import TableStore, bucket, fresh_store_root
from plantilla.plans import warehouse as W
from plantilla.sources.extracts import SourceTables, latest_state
from plantilla.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS


def merge_latest(store: TableStore, table: str, rows: DataFrame, source: str) -> tuple[str, list[int] | None]:
    """Write ``table`` anew with ``rows`` merged in; of each record's rows the latest extract's stays.

    Only the key buckets that ``rows`` fall into are read and written.  Returns the new folder and those
    buckets (None for all), for the caller to record.
    """
    key, schema = SOURCE_KEYS[source], SOURCE_SCHEMAS[source]
    parts = None
    if store.exists(table):
        parts = sorted(r[0] for r in rows.select(bucket(key)).distinct().collect())
        rows = store.read(table, schema, parts).unionByName(rows)
    return store.write(table, latest_state(rows, key), bucket(key)), parts


def record_mirror(store: TableStore, table: str, path: str, parts: list[int] | None, extracts: list) -> None:
    """Stage a mirror's new folder and the ``extracts`` that it takes in."""
    store.record(table, "replace", path, None, 0, 0, parts=parts)
    for extracted_at in extracts:
        store.record(table, "append", None, extracted_at, 0, 0)


def mirror(spark: SparkSession, base_dir: str, table: str, root: str | None = None) -> DataFrame:
    """A stored copy of a source table with one row per record, brought up to the latest extract.

    The copy in ``root`` knows which extracts it holds, so one that lands late is merged as well.
    """
    store = TableStore(spark, root or fresh_store_root(spark, "mirror"))
    src = SourceTables(spark, base_dir, erased=erased_people(store))
    log, seen = src.raw(table), store.finished_runs(table)
    missing = [t for t in src.extract_times((table,)) if t not in seen]
    if missing or not store.exists(table):
        if seen:
            log = log.filter(F.col("extracted_at").isin([F.lit(t).cast("timestamp_ntz") for t in missing]))
        path, parts = merge_latest(store, table, log, table)
        record_mirror(store, table, path, parts, missing)
        store.merge_small(table, SOURCE_SCHEMAS[table], bucket(SOURCE_KEYS[table]))
        store.commit()
    return store.read(table, SOURCE_SCHEMAS[table])


def employees_current(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Latest extracted state of every employee."""
    return mirror(spark, base_dir, "employees", root)


def absences_current(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Latest extracted version of every absence, corrections applied."""
    return mirror(spark, base_dir, "absences", root)


def reviews_current(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Latest extracted version of every review."""
    return mirror(spark, base_dir, "reviews", root)


def enrollments_current(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Latest extracted state of every enrollment."""
    return mirror(spark, base_dir, "enrollments", root)


def employee_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each employee worked, and under which names, in periods without gap or overlap.

    A period ends when a new version of the employee, of their department or of their office begins.
    """
    src = SourceTables(spark, base_dir)
    people, departments, offices = (
        W.dimension_history(src, name, with_keys=False) for name in ("dim_employee", "dim_department", "dim_office")
    )

    def starts(dimension: DataFrame, key: str) -> DataFrame:
        # A key has one version per extract at most, so the array stays short.
        return dimension.groupBy(key).agg(F.collect_set("valid_from").alias(f"{key}_starts"))

    def inside(cuts: str) -> Column:
        none = F.array().cast("array<timestamp_ntz>")
        return F.filter(
            F.coalesce(F.col(cuts), none),
            lambda at: (at > F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))),
        )

    people = people.join(starts(departments, "department_id"), "department_id", "left")
    people = people.join(starts(offices, "office_code"), "office_code", "left")
    cuts = F.array_distinct(F.concat(F.array("valid_from"), inside("department_id_starts"), inside("office_code_starts")))
    periods = people.withColumn("valid_from", F.explode(cuts))
    following = F.lead("valid_from").over(Window.partitionBy("employee_id").orderBy("valid_from"))
    periods = periods.withColumn("valid_to", following)
    periods = as_of_version(
        periods, departments, "department_id", F.col("valid_from"),
        [F.col("ver.name").alias("department_name"), F.col("ver.office_code").alias("department_office_code")],
    )
    periods = as_of_version(
        periods, offices, "office_code", F.col("valid_from"), [F.col("ver.name").alias("office_name"), "ver.city", "ver.country"]
    )
    return periods.select(
        "employee_id", "valid_from", "valid_to", "first_name", "last_name", "salary", "manager_id", "department_id",
        "department_name", "department_office_code", "office_code", "office_name", "city", "country",
    )


def absence_entries(absences: DataFrame) -> DataFrame:
    """Ledger entries of an absence log: +1 books a valid absence, -1 takes back what was booked before."""
    states = absences.dropDuplicates(["absence_id", "extracted_at"])
    counts = F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(False))
    days = F.datediff("end_date", "start_date") + 1
    values = F.struct("employee_id", "start_date", "absence_type", days.alias("days"), "justified")
    now = states.select("absence_id", F.col("extracted_at").alias("run_ts"), F.when(counts, values).alias("now"))
    before = F.lag("now").over(Window.partitionBy("absence_id").orderBy("run_ts")).alias("before")
    changed = now.select("absence_id", "run_ts", "now", before).filter(~F.col("now").eqNullSafe(F.col("before")))
    booked = changed.filter("now is not null").select("run_ts", "absence_id", F.lit(1).alias("entry"), "now.*")
    reversed_ = changed.filter("before is not null").select("run_ts", "absence_id", F.lit(-1).alias("entry"), "before.*")
    return booked.unionByName(reversed_)


def absence_ledger(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append-only ledger of absences: a correction reverses the old entry and books the new one.

    Entries of extracts that the ledger in ``root`` already holds are never touched or repeated.
    """
    store = TableStore(spark, root or fresh_store_root(spark, "ledger"))
    src = SourceTables(spark, base_dir)
    entries = absence_entries(src.raw("absences"))
    runs, done = src.extract_times(("absences",)), store.finished_runs("absence_ledger")
    if done:
        entries = entries.filter(F.col("run_ts") > F.lit(max(done)).cast("timestamp_ntz"))
    if runs and runs[-1] not in done:
        store.append("absence_ledger", entries, runs[-1])
        store.merge_small("absence_ledger", entries.schema)
        store.commit()
    return store.read("absence_ledger", entries.schema)


def absence_fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absences whose number of loaded facts differs from the source's current state, with the kind of difference."""
    key = ["employee_id", "date", "absence_type", "total_days"]
    now = SourceTables(spark, base_dir).absences
    days = (F.datediff("end_date", "start_date") + 1).alias("total_days")
    source = now.select("employee_id", F.col("start_date").alias("date"), "absence_type", days, F.lit(1).alias("source"), F.lit(0).alias("fact"))
    facts = W.facts_absences_by_employee_id(spark, base_dir).select(*key, F.lit(0).alias("source"), F.lit(1).alias("fact"))
    counts = source.unionByName(facts).groupBy(*key).agg(F.sum("source").alias("source_rows"), F.sum("fact").alias("fact_rows"))
    problem = (
        F.when(F.col("fact_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "obsolete")
        .when(F.col("fact_rows") < F.col("source_rows"), "short")
        .otherwise("repeated")
    )
    return counts.filter("source_rows <> fact_rows").withColumn("problem", problem)
