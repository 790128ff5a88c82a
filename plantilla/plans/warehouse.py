"""The warehouse: three type 2 dimensions, three fact tables and a calendar.

Two entry points compute the same tables:

* ``Warehouse.refresh(run_ts)`` is the scheduled load.  Per run it adds the
  calendar (first run), syncs the office, department and employee dimensions,
  then appends absence, review and training facts, all with one ``run_ts``.
  A run is committed to a ``TableStore`` manifest at once, so a stopped one is
  redone.  Finished runs are known per table: a table that joins an existing
  warehouse later catches up, and no run is applied to a table twice.
* The ``*_history`` functions replay every extract at once (backfill) with
  set-based windows and joins; they return the tables the scheduled load
  would hold after its last run.

Facts bind to the employee version current at load time.  By default the
match key of a fact contains that version, so a new version makes the next
load insert the employee's whole history again; ``match_on="employee_id"``
matches stored facts by employee instead.  Facts matched so are a table of their own.

Dimensions are kept in buckets of their natural key and facts by year, so a
run reads and writes only the parts that its extracts touch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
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

from plantilla.operators.calendar import CALENDAR_COLUMNS, calendar
from plantilla.operators.erasure import erased_people, without_personal_values
from plantilla.operators.intervals import split_by_month
from plantilla.operators.facts import (
    as_of_version,
    current_versions,
    first_appearance,
    new_facts,
    state_intervals,
    version_segments,
)
from plantilla.operators.keys import assign_keys, assign_keys_counted
from plantilla.operators.scd2 import DimensionSpec, empty_dimension, reject_clashing_rows, scd2_history, scd2_merge
from plantilla.operators.store import TableStore, bucket, fresh_store_root
from plantilla.sources.extracts import SourceTables, latest_state, valid_spells
from plantilla.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS

OFFICE = DimensionSpec("dim_office", "office_code", "office_sk", ("name", "city", "country"))
DEPARTMENT = DimensionSpec("dim_department", "department_id", "department_sk", ("name", "office_code"))
EMPLOYEE = DimensionSpec(
    "dim_employee",
    "employee_id",
    "employee_sk",
    ("first_name", "last_name", "salary", "department_id", "office_code", "manager_id"),
    ("gender", "birth_date", "hire_date"),
    {"salary": "decimal(12,2)"},
)
EMPLOYEE_ORDER = (
    "first_name", "last_name", "gender", "birth_date", "hire_date", "salary",
    "department_id", "office_code", "manager_id",
)
DIMENSIONS = {"dim_office": ("offices", OFFICE, None), "dim_department": ("departments", DEPARTMENT, None),
              "dim_employee": ("employees", EMPLOYEE, EMPLOYEE_ORDER)}

# Facts that share a file once a fact table has been compacted.
FACTS_PER_FILE = 1_000_000

# The calendar span the warehouse starts with.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

_TS = TimestampNTZType()
FACT_SCHEMAS = {
    "fact_absences": StructType([
        StructField("fact_id", LongType()), StructField("date", DateType()),
        StructField("employee_id", StringType()), StructField("employee_valid_from", _TS),
        StructField("department_id", StringType()), StructField("office_code", StringType()),
        StructField("absence_type", StringType()), StructField("total_days", IntegerType()),
        StructField("justified", BooleanType()), StructField("loaded_at", _TS),
    ]),
    "fact_reviews": StructType([
        StructField("fact_id", LongType()), StructField("date", DateType()),
        StructField("employee_id", StringType()), StructField("employee_valid_from", _TS),
        StructField("reviewer_id", StringType()), StructField("reviewer_valid_from", _TS),
        StructField("score", DecimalType(3, 2)), StructField("loaded_at", _TS),
    ]),
    "fact_training": StructType([
        StructField("fact_id", LongType()), StructField("date", DateType()),
        StructField("employee_id", StringType()), StructField("employee_valid_from", _TS),
        StructField("course_id", LongType()), StructField("status", StringType()),
        StructField("score", DecimalType(5, 2)), StructField("loaded_at", _TS),
    ]),
}
FACT_COLUMNS = {name: schema.fieldNames() for name, schema in FACT_SCHEMAS.items()}

MATCH_KEYS = {
    "fact_absences": ["date", "employee_id", "employee_valid_from", "absence_type", "total_days"],
    "fact_reviews": ["date", "employee_id", "employee_valid_from", "score"],
    "fact_training": ["date", "employee_id", "employee_valid_from", "course_id"],
}


def match_key(table: str, match_on: str) -> list[str]:
    if match_on == "version":
        return MATCH_KEYS[table]
    if match_on == "employee_id":
        return [c for c in MATCH_KEYS[table] if c != "employee_valid_from"]
    raise ValueError(f"match_on must be 'version' or 'employee_id', not {match_on!r}")


def dimension_columns(spec: DimensionSpec, order: tuple[str, ...] | None) -> list[str]:
    return spec.column_order(order)


# --------------------------------------------------------------------------
# Batches: what one load reads from the sources.
# --------------------------------------------------------------------------

def absence_batch(absences: DataFrame) -> DataFrame:
    """Loadable absence rows: both dates present, end not before start."""
    return valid_spells(absences).select(
        "absence_id", "employee_id", F.col("start_date").alias("date"), "absence_type",
        F.col("days").alias("total_days"), "justified",
    )


def review_batch(reviews: DataFrame) -> DataFrame:
    """Loadable reviews: score within 1.00 to 5.00 and a named reviewer."""
    return reviews.filter(F.col("score").between(1, 5) & F.col("reviewer_id").isNotNull()).select(
        "review_id", "employee_id", F.col("review_date").alias("date"), "reviewer_id", "score"
    )


def training_batch(enrollments: DataFrame) -> DataFrame:
    """Loadable enrollments: a completion date, whatever the status; score NULL or 0 to 100."""
    ok_score = F.col("score").isNull() | F.col("score").between(0, 100)
    return enrollments.filter(F.col("completed_on").isNotNull() & ok_score).select(
        "employee_id", "course_id", F.col("completed_on").alias("date"), "status", "score"
    )


def _bind_employee(batch: DataFrame, versions: DataFrame) -> DataFrame:
    return batch.join(versions, "employee_id", "inner")


# --------------------------------------------------------------------------
# Backfill: whole history in one pass.
# --------------------------------------------------------------------------

def dimension_history(src: SourceTables, name: str, with_keys: bool = True) -> DataFrame:
    """The dimension after replaying every extract; without keys its surrogate key column is NULL."""
    table, spec, order = DIMENSIONS[name]
    return scd2_history(src.raw(table), spec, with_keys=with_keys).select(dimension_columns(spec, order))


def _employee_versions(dim_employee: DataFrame) -> DataFrame:
    return dim_employee.select(
        "employee_id", "valid_from", "valid_to", "department_id", "office_code"
    )


def absence_fact_history(
    src: SourceTables, dim_employee: DataFrame, runs: list[dt.datetime], match_on: str = "version", with_ids: bool = True
) -> DataFrame:
    states = state_intervals(src.raw("absences"), ["absence_id"])
    batch = valid_spells(states).select(
        "absence_id", "employee_id", "_from", "_to", F.col("start_date").alias("date"), "absence_type",
        F.col("days").alias("total_days"), "justified",
    )
    segs = version_segments(batch, _employee_versions(dim_employee), on="employee_id")
    facts = segs.select(
        "s.absence_id", "s.date", "s.employee_id", F.col("v.valid_from").alias("employee_valid_from"),
        "v.department_id", "v.office_code", "s.absence_type", "s.total_days", "s.justified",
        F.col("_seg").alias("loaded_at"), "_until",
    )
    firsts = first_appearance(facts, match_key("fact_absences", match_on), runs)
    if not with_ids:
        return firsts.withColumn("fact_id", F.lit(None).cast("long")).select(FACT_COLUMNS["fact_absences"])
    keyed = assign_keys(firsts, ["loaded_at", "absence_id"], "fact_id", ordered=False)
    return keyed.select(FACT_COLUMNS["fact_absences"])


def review_fact_history(src: SourceTables, dim_employee: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    states = state_intervals(src.raw("reviews"), ["review_id"])
    batch = states.filter(F.col("score").between(1, 5) & F.col("reviewer_id").isNotNull()).select(
        "review_id", "employee_id", "reviewer_id", "_from", "_to", F.col("review_date").alias("date"), "score"
    )
    segs = version_segments(batch, _employee_versions(dim_employee), on="employee_id")
    facts = segs.select(
        "s.review_id", "s.date", "s.employee_id", F.col("v.valid_from").alias("employee_valid_from"),
        "s.reviewer_id", "s.score", F.col("_seg").alias("loaded_at"), "_until",
    )
    firsts = first_appearance(facts, match_key("fact_reviews", "version"), runs)
    reviewers = dim_employee.select(
        F.col("employee_id").alias("reviewer_id"), "valid_from", "valid_to",
        F.col("employee_id").alias("_rid"),
    )
    bound = as_of_version(
        firsts, reviewers, "reviewer_id", F.col("loaded_at"),
        [F.col("ver._rid").alias("_rid"), F.col("ver.valid_from").alias("reviewer_valid_from")],
    ).withColumn("reviewer_id", F.col("_rid"))
    keyed = assign_keys(bound, ["loaded_at", "review_id"], "fact_id", ordered=False)
    return keyed.select(FACT_COLUMNS["fact_reviews"])


def training_fact_history(src: SourceTables, dim_employee: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    states = state_intervals(src.raw("enrollments"), ["employee_id", "course_id"])
    ok_score = F.col("score").isNull() | F.col("score").between(0, 100)
    batch = states.filter(F.col("completed_on").isNotNull() & ok_score).select(
        "employee_id", "course_id", "_from", "_to", F.col("completed_on").alias("date"), "status", "score"
    )
    segs = version_segments(batch, _employee_versions(dim_employee), on="employee_id")
    facts = segs.select(
        "s.date", "s.employee_id", F.col("v.valid_from").alias("employee_valid_from"), "s.course_id",
        "s.status", "s.score", F.col("_seg").alias("loaded_at"), "_until",
    )
    firsts = first_appearance(facts, match_key("fact_training", "version"), runs)
    keyed = assign_keys(firsts, ["loaded_at", "employee_id", "course_id"], "fact_id", ordered=False)
    return keyed.select(FACT_COLUMNS["fact_training"])


# --------------------------------------------------------------------------
# Scheduled load: one run at a time, committed step by step.
# --------------------------------------------------------------------------

class Warehouse:
    """Incremental warehouse kept in a ``TableStore`` folder."""

    STEPS = ("dim_date", "dim_office", "dim_department", "dim_employee",
             "fact_absences", "fact_reviews", "fact_training")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        root: str | None = None,
        match_on: str = "version",
        layout: str = "tables",
        calendar_span: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    ):
        self.spark = spark
        self.store = TableStore(spark, root or fresh_store_root(spark, "warehouse"))
        self.src = SourceTables(spark, base_dir, layout, erased_people(self.store))
        self.match_on = match_on
        self.calendar_span = calendar_span

    # -- reading ------------------------------------------------------------
    def dimension(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        table, spec, order = DIMENSIONS[name]
        empty = empty_dimension(self.spark, spec, SOURCE_SCHEMAS[table]).select(dimension_columns(spec, order))
        return self.store.read(name, empty.schema, buckets)

    def stored_name(self, step: str) -> str:
        """Facts matched by employee are kept apart from those matched by version."""
        return step if step not in FACT_SCHEMAS or self.match_on == "version" else f"{step}_by_{self.match_on}"

    def facts(self, name: str, years: list[int] | None = None) -> DataFrame:
        return self.store.read(self.stored_name(name), FACT_SCHEMAS[name], years)

    def finished(self, step: str) -> set[dt.datetime]:
        return self.store.finished_runs(self.stored_name(step))

    def dim_date(self) -> DataFrame:
        schema = calendar(self.spark, None, None).schema
        return self.store.read("dim_date", schema)

    # -- one run --------------------------------------------------------------
    def refresh(self, run_ts: dt.datetime, steps: tuple[str, ...] | None = None) -> None:
        """Apply one run to every table that hasn't seen it; a stopped run is redone.

        ``steps`` limits the run to some tables, for loads that keep only part of the warehouse.  A run
        commits atomically: readers see its versions once its manifest rows are written.
        """
        for step in self.STEPS:
            done = self.finished(step)
            if run_ts in done or (steps is not None and step not in steps):
                continue
            if done and run_ts < max(done):
                raise ValueError(f"run_ts {run_ts} is older than the stored history of {step} ({max(done)})")
            if step == "dim_date":
                self._calendar(run_ts)
            elif step in DIMENSIONS:
                self._dimension(step, run_ts)
            elif run_ts not in self.finished("dim_employee"):
                raise ValueError(f"{step} needs the employee dimension of {run_ts}")
            else:
                self._facts(step, run_ts)
        self.store.commit()

    def _calendar(self, run_ts) -> None:
        """Add the days of ``calendar_span`` that the stored calendar lacks."""
        days = calendar(self.spark, *self.calendar_span, existing=self.dim_date()).checkpoint()
        added = days.count()
        if added:
            self.store.append("dim_date", days, run_ts, added)
        else:
            self.store.record("dim_date", "append", None, run_ts, 0, 0)

    def _dimension(self, name: str, run_ts) -> None:
        """Merge the records extracted since the last run; only buckets with a changed record are written."""
        table, spec, order = DIMENSIONS[name]
        log = self._since_last_run(table, name, run_ts)
        reject_clashing_rows(log, spec.natural_key)
        source = latest_state(log, SOURCE_KEYS[table])
        in_bucket = bucket([spec.natural_key])
        met = [r[0] for r in log.select(in_bucket).distinct().collect()]
        stored = self.dimension(name, met)
        top = self.store.top_key(name)
        result = scd2_merge(stored, source, spec, run_ts, order, max_sk=top)
        if result.added == 0:
            self.store.record(name, "replace", None, run_ts, 0, 0)
            return
        opened = result.dimension.filter(F.col("valid_from") == F.lit(run_ts).cast("timestamp_ntz"))
        changed = sorted(r[0] for r in opened.select(in_bucket).distinct().collect())
        self.store.replace(
            name, result.dimension.filter(in_bucket.isin(changed)), run_ts, result.added, result.closed,
            by=in_bucket, parts=changed, top_key=top + result.added,
        )
        self.store.merge_small(name, stored.schema, in_bucket)

    def repair_dimension(self, name: str) -> DataFrame:
        """Take up extracts that arrived after later ones had been loaded; returns the versions that changed.

        The histories of the late records are replayed whole and compared with the stored ones, and buckets
        with a difference are written anew.  Every version keeps its surrogate key.  One that merely starts
        earlier keeps it too, so its key still names what it named before.  One row per version that was
        ``added``, ``removed`` or ``changed`` (in its end only).
        """
        table, spec, order = DIMENSIONS[name]
        key, done = spec.natural_key, self.finished(name)
        late = [t for t in self.src.extract_times((table,)) if done and t < max(done) and t not in done]
        # Versions follow from the values as extracted; those of erased people are left out afterwards.
        log = SourceTables(self.spark, self.src.base_dir, self.src.layout).raw(table)
        log = log.filter(F.col("extracted_at") <= F.lit(max(done, default=None)).cast("timestamp_ntz"))
        arrived = log.filter(F.col("extracted_at").isin([F.lit(t).cast("timestamp_ntz") for t in late])).select(key).distinct()
        in_bucket = bucket([key])
        met = sorted(r[0] for r in arrived.select(in_bucket).distinct().collect()) if late else []
        stored = self.dimension(name, met)
        now = scd2_history(log.join(arrived, key, "left_semi"), spec, with_keys=False).drop(spec.surrogate_key)
        now = without_personal_values(now, self.src.erased)
        before = stored.join(arrived, key, "left_semi").select(
            key, "valid_from", F.col("valid_to").alias("old_valid_to"), F.col(spec.surrogate_key).alias("old_key")
        )
        both = now.withColumn("now", F.lit(True)).join(before, [key, "valid_from"], "full")
        # A stored version that is gone has become part of the one before it, which takes over its key.
        following = Window.partitionBy(key).orderBy("valid_from")
        gone = F.col("now").isNull()
        inherited = F.when(F.lead(gone).over(following), F.lead("old_key").over(following))
        change = (
            F.when(gone, "removed").when(F.col("old_key").isNull(), "added")
            .when(~F.col("valid_to").eqNullSafe(F.col("old_valid_to")), "changed")
        )
        both = both.select("*", change.alias("change"), F.coalesce("old_key", inherited).alias(spec.surrogate_key)).checkpoint()
        changes = both.filter("change is not null")
        if late:
            self._write_repair(name, both.filter("now"), changes, stored.join(arrived, key, "left_anti"), late)
        return changes.select(
            F.lit(name).alias("dimension"), F.col(key).alias("natural_key"), "valid_from", "change",
            "old_valid_to", F.col("valid_to").alias("new_valid_to"),
        )

    def _write_repair(self, name: str, repaired: DataFrame, changes: DataFrame, others: DataFrame, late: list) -> None:
        """Replace the buckets that ``changes`` fall into, and record the ``late`` runs as finished."""
        _, spec, order = DIMENSIONS[name]
        in_bucket, columns = bucket([spec.natural_key]), dimension_columns(spec, order)
        changed = sorted(r[0] for r in changes.select(in_bucket).distinct().collect())
        sizes = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
        if changed:
            top, sk = self.store.top_key(name), spec.surrogate_key
            new, added = assign_keys_counted(repaired.filter(F.col(sk).isNull()).drop(sk), [spec.natural_key, "valid_from"], sk, start=top, ordered=False)
            whole = [df.select(columns) for df in (repaired.filter(F.col(sk).isNotNull()), new, others)]
            whole = reduce(DataFrame.unionByName, whole).filter(in_bucket.isin(changed))
            path = self.store.write(name, whole, in_bucket)
            self.store.record(name, "replace", path, None, 0, 0, parts=changed, top_key=top + added)
        for run_ts in late:
            last = run_ts == late[-1]
            self.store.record(name, "append", None, run_ts, sizes.get("added", 0) * last, sizes.get("changed", 0) * last)
        self.store.commit()

    def _since_last_run(self, table: str, step: str, run_ts) -> DataFrame:
        """Source rows that no earlier run has shown to the table of ``step``."""
        rows = self.src.raw(table).filter(F.col("extracted_at") <= F.lit(run_ts).cast("timestamp_ntz"))
        done = self.finished(step)
        return rows.filter(F.col("extracted_at") > F.lit(max(done)).cast("timestamp_ntz")) if done else rows

    def _touched(self, table: str, step: str, run_ts) -> DataFrame:
        """State as of the run of those records that can bring a new fact.

        These are the records extracted since the last run, those of employees with a version that
        opened since then, and those whose match key has a NULL, which equals nothing stored.
        """
        done = self.finished(step)
        if not done:
            return self.src.as_of(table, run_ts)
        key = SOURCE_KEYS[table]
        now, before = (F.lit(t).cast("timestamp_ntz") for t in (run_ts, max(done)))
        log = self.src.raw(table).filter(F.col("extracted_at") <= now)
        opened = self.dimension("dim_employee").filter((F.col("valid_from") > before) & (F.col("valid_from") <= now))
        keys = self._since_last_run(table, step, run_ts).select(key)
        keys = keys.unionByName(log.join(opened.select("employee_id"), "employee_id", "left_semi").select(key))
        if table == "absences":
            keys = keys.unionByName(log.filter(F.col("absence_type").isNull()).select(key))
        return latest_state(log.join(keys.distinct(), key, "left_semi"), key)

    def _facts(self, name: str, run_ts) -> None:
        versions = current_versions(self.dimension("dim_employee"), "employee_id", ["department_id", "office_code"], run_ts)
        ts = F.lit(run_ts).cast("timestamp_ntz")
        if name == "fact_absences":
            batch = _bind_employee(absence_batch(self._touched("absences", name, run_ts)), versions)
            order = ["absence_id"]
        elif name == "fact_reviews":
            batch = _bind_employee(review_batch(self._touched("reviews", name, run_ts)), versions.drop("department_id", "office_code"))
            reviewers = versions.select(
                F.col("employee_id").alias("reviewer_id"), F.col("employee_valid_from").alias("reviewer_valid_from")
            )
            batch = batch.join(reviewers, "reviewer_id", "left").withColumn(
                "reviewer_id", F.when(F.col("reviewer_valid_from").isNotNull(), F.col("reviewer_id"))
            )
            order = ["review_id"]
        else:
            batch = _bind_employee(training_batch(self._touched("enrollments", name, run_ts)), versions.drop("department_id", "office_code"))
            order = ["employee_id", "course_id"]
        table = self.stored_name(name)
        if self.store.exists(table):
            batch = batch.checkpoint()
            years = [r[0] for r in batch.select(F.year("date")).distinct().collect()]
            batch = new_facts(batch, self.facts(name, years), match_key(name, self.match_on))
        top = self.store.top_key(table)
        keyed, added = assign_keys_counted(batch.withColumn("loaded_at", ts), order, "fact_id", start=top, ordered=False)
        if added == 0:
            self.store.record(table, "append", None, run_ts, 0, 0)
            return
        self.store.append(table, keyed.select(FACT_COLUMNS[name]), run_ts, added, by=F.year("date"), top_key=top + added)
        self.store.merge_small(table, FACT_SCHEMAS[name], F.year("date"))

    def refresh_all(
        self, runs: list[dt.datetime] | None = None, bootstrap: bool = True, steps: tuple[str, ...] | None = None
    ) -> DataFrame:
        """Bring every table up to the last run and return the per-run report; ``steps`` as in ``refresh``.

        Tables that no run has reached yet are loaded with ``backfill`` (one set-based pass that
        commits the same rows the runs would).  Those that have some runs get the others one at a time.
        """
        runs = sorted(self.src.extract_times() if runs is None else runs)
        steps = tuple(s for s in self.STEPS if steps is None or s in steps)
        # Facts bind to versions as of their run, so dimensions may be ahead of them.
        for part in ([s for s in steps if s not in FACT_SCHEMAS], [s for s in steps if s in FACT_SCHEMAS]) if bootstrap else [steps]:
            new = tuple(s for s in part if not self.finished(s))
            if bootstrap and new:
                self.backfill(runs, new)
            for run_ts in runs:
                self.refresh(run_ts, tuple(part))
        return self.report()

    def backfill(self, runs: list[dt.datetime], steps: tuple[str, ...] | None = None) -> None:
        """Load the whole history for ``runs`` at once into tables that no run has reached yet.

        Dimensions and facts come from the replay functions; each run's report row is derived from them
        (versions opened and closed at the run, facts loaded at it), and everything is committed
        together.  ``steps`` limits the tables as in ``refresh``; ``runs`` must then be every extract time
        of the sources those steps read.  Facts need the employee dimension, from this call or before.
        """
        steps = tuple(s for s in self.STEPS if steps is None or s in steps)
        if any(self.finished(s) for s in steps):
            raise ValueError("backfill needs tables without any finished run")
        if not runs:
            return
        src = _RestrictedSources(self.src, runs[-1])
        for step in steps:
            if step == "dim_date":
                days = calendar(self.spark, *self.calendar_span, existing=self.dim_date()).checkpoint()
                added = {runs[0]: days.count()}
                self.record_runs(step, "append", self.store.write(step, days), runs, added, {})
            elif step in DIMENSIONS:
                spec = DIMENSIONS[step][1]
                path = self.store.write(step, dimension_history(src, step), bucket([spec.natural_key]))
                written = self.spark.read.schema(self.dimension(step).schema).parquet(path)
                self.record_runs(step, "replace", path, runs, counts(written, "valid_from"), counts(written, "valid_to"))
            else:
                if runs[-1] not in self.finished("dim_employee"):
                    raise ValueError("fact steps need the dim_employee step")
                employees = self.dimension("dim_employee").filter(F.col("valid_from") <= F.lit(runs[-1]).cast("timestamp_ntz"))
                builders = {
                    "fact_absences": lambda e: absence_fact_history(src, e, runs, self.match_on),
                    "fact_reviews": lambda e: review_fact_history(src, e, runs),
                    "fact_training": lambda e: training_fact_history(src, e, runs),
                }
                # Facts with their keys are kept already, so counting them doesn't compute them again.
                facts = builders[step](employees)
                path = self.store.write(self.stored_name(step), facts, F.year("date"), tasks=1 + facts.count() // FACTS_PER_FILE)
                written = self.spark.read.schema(FACT_SCHEMAS[step]).parquet(path)
                self.record_runs(self.stored_name(step), "append", path, runs, counts(written, "loaded_at"), {})
        self.store.commit()

    def record_runs(self, table: str, kind: str, path: str, runs: list, added: dict, closed: dict, top_key: int | None = None) -> None:
        """One manifest row per run; the last one names the folder.  Unless ``top_key`` is given, keys run from 1, one per row."""
        for run_ts in runs:
            last = run_ts == runs[-1]
            self.store.record(
                table, kind, path if last else None, run_ts, added.get(run_ts, 0), closed.get(run_ts, 0),
                top_key=(top_key or sum(added.values())) if last else None,
            )

    def compact(self, name: str) -> DataFrame:
        """Rewrite a fact table into one file for every started ``FACTS_PER_FILE`` facts of a year.

        Readers see the old files or the new ones.  Returns ``year``, ``facts``, ``files_before`` and ``files_after``.
        """
        old, table = self.facts(name), self.stored_name(name)
        before = files_by_year(old)
        # One entry per calendar year.
        files = {r["year"]: -(-r["facts"] // FACTS_PER_FILE) for r in before.collect()}
        if files:
            of_year = F.create_map(*[F.lit(x) for pair in files.items() for x in pair])
            file = F.pmod("fact_id", F.element_at(of_year, F.year("date")))
            self.store.record(table, "replace", self.store.write(table, old, F.year("date"), file), None, 0, 0)
            self.store.commit()
        after = files_by_year(self.facts(name)).withColumnRenamed("files", "files_after")
        return after.join(before.select("year", F.col("files").alias("files_before")), "year").select(
            "year", "facts", "files_before", "files_after"
        )

    def report(self) -> DataFrame:
        """Rows added and closed per run and table of this warehouse."""
        return self.store.report(tuple(self.stored_name(s) for s in self.STEPS))


def counts(rows: DataFrame, column: str) -> dict[dt.datetime, int]:
    """Rows per run: one entry for each, whatever the table's size."""
    return {r[0]: r[1] for r in rows.filter(F.col(column).isNotNull()).groupBy(column).count().collect()}


def files_by_year(facts: DataFrame) -> DataFrame:
    """Number of facts, and of stored files that hold them, per year of their date."""
    in_file = facts.select(F.year("date").alias("year"), F.input_file_name().alias("file")).groupBy("year", "file").count()
    return in_file.groupBy("year").agg(F.sum("count").alias("facts"), F.count("*").alias("files"))


class _RestrictedSources(SourceTables):
    """Source tables limited to rows extracted at or before ``until``."""

    def __init__(self, src: SourceTables, until):
        super().__init__(src.spark, src.base_dir, src.layout, src.erased)
        self.src, self.until = src, until

    def raw(self, name: str) -> DataFrame:
        df = self.src.raw(name)
        if "extracted_at" in df.columns:
            df = df.filter(F.col("extracted_at") <= F.lit(self.until).cast("timestamp_ntz"))
        return df


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _dimension_job(spark: SparkSession, base_dir: str, name: str, root: str | None) -> DataFrame:
    """Apply the runs that the dimension in ``root`` has not seen yet, and return it."""
    wh = Warehouse(spark, base_dir, root)
    wh.refresh_all(steps=(name,))
    return wh.dimension(name)


def scd2_offices(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Office dimension as type 2 history over every extract (tracks name, city, country)."""
    return _dimension_job(spark, base_dir, "dim_office", root)


def scd2_departments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Department dimension as type 2 history over every extract (tracks name, office)."""
    return _dimension_job(spark, base_dir, "dim_department", root)


def scd2_employees(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Employee dimension as type 2 history: names, salary, department, office and manager."""
    return _dimension_job(spark, base_dir, "dim_employee", root)


def repair_dimensions(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Take up extracts that the dimensions in ``root`` missed, and list every version this changes.

    Doing it again, or sending rows again, changes nothing.  Facts keep the start of the version that they
    were loaded with; where that version now starts earlier, the start lies within it.
    """
    wh = Warehouse(spark, base_dir, root)
    return reduce(DataFrame.unionByName, [wh.repair_dimension(name) for name in DIMENSIONS])


def _fact_job(spark: SparkSession, base_dir: str, name: str, root: str | None, match_on: str = "version") -> DataFrame:
    """Apply the runs that the fact table in ``root`` has not seen yet, and return it."""
    wh = Warehouse(spark, base_dir, root, match_on)
    wh.refresh_all(steps=("dim_employee", name))
    return wh.facts(name)


def facts_absences(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All absence facts after replaying every load (employee version in the match key)."""
    return _fact_job(spark, base_dir, "fact_absences", root)


def facts_absences_by_employee_id(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Absence facts matched by employee, so new employee versions do not reload history."""
    return _fact_job(spark, base_dir, "fact_absences", root, match_on="employee_id")


def facts_reviews(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All review facts, with the reviewer version current at each load."""
    return _fact_job(spark, base_dir, "fact_reviews", root)


def facts_training(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All training facts for enrollments carrying a completion date."""
    return _fact_job(spark, base_dir, "fact_training", root)


def compact_fact_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the fact tables in ``root``, which grow by small pieces with every run, into few files.

    Runs that a table has not seen yet are loaded first.  One row per table and year, with the number of
    facts and of files before and after.
    """
    wh = Warehouse(spark, base_dir, root)
    wh.refresh_all(steps=("dim_employee", *FACT_SCHEMAS))
    tables = [wh.compact(name).select(F.lit(name).alias("table_name"), "*") for name in FACT_SCHEMAS]
    return reduce(DataFrame.unionByName, tables)


def absence_facts_by_month(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The absence fact table split by calendar month: one row per fact and month it touches.

    A fact covers ``total_days`` days from its ``date``; each row carries the
    days of that span inside the month, so monthly reports sum ``days``
    without splitting spells again.  The days of a fact's rows add up to its
    ``total_days``.
    """
    facts = facts_absences(spark, base_dir, root).withColumn(
        "_end", F.date_add(F.col("date"), F.col("total_days") - 1)
    )
    return split_by_month(facts, "date", "_end").select(
        "fact_id", "month", "employee_id", "employee_valid_from", "department_id", "office_code",
        "absence_type", "justified", F.col("days").cast("int").alias("days"),
    )


def warehouse_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the scheduled refresh for every extract time; rows added and closed per run and table."""
    wh = Warehouse(spark, base_dir, root)
    return wh.refresh_all()
