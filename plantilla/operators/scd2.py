"""Type 2 slowly changing dimensions.

Two ways to compute the same table:

* ``scd2_merge`` applies one load: new keys get a version, keys whose tracked
  columns changed (null-safe comparison) have their current version closed at
  ``run_ts`` and a new one opened.  Keys missing from the source stay current.
  Carried columns are stored but never compared.
* ``scd2_history`` replays a whole extract log in one set-based pass.  A key's
  state only changes at extracts that carry a row for it, so a version opens
  exactly where the tracked tuple differs from the previous distinct state.
  This is the backfill path; its output equals applying ``scd2_merge`` once
  per extract time.

Versions are ``[valid_from, valid_to)`` with a NULL ``valid_to`` while open.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.operators.keys import assign_keys, assign_keys_counted, max_key
from plantilla.operators.tables import row_hash


@dataclass(frozen=True)
class DimensionSpec:
    """What a type 2 dimension keeps: its keys, tracked and carried columns, and types."""

    name: str
    natural_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    casts: dict[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.tracked + self.carried

    def column_order(self, all_attrs: tuple[str, ...] | None = None) -> list[str]:
        attrs = all_attrs or self.attributes
        return [self.surrogate_key, self.natural_key, *attrs, "valid_from", "valid_to", "is_current"]

    def typed(self, df: DataFrame) -> DataFrame:
        for c, t in self.casts.items():
            df = df.withColumn(c, F.col(c).cast(t))
        return df


def _changed(tracked: tuple[str, ...], left: str, right: str) -> Column:
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked],
    )


def reject_clashing_rows(log: DataFrame, key: str, ts: str = "extracted_at") -> None:
    """Raise when one extract holds two different rows for a key; all columns count, and copies are fine.

    Whole rows are compared, by their hashes, so a NULL that stands in another column makes a difference.
    """
    row = row_hash(log)
    ends = log.groupBy(key, ts).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    clash = ends.filter("low <> high").first()
    if clash:
        raise ValueError(f"two different source rows for {key}={clash[0]!r} at {clash[1]}")


@dataclass
class MergeResult:
    dimension: DataFrame
    added: int
    closed: int


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    run_ts,
    ordered_attrs: tuple[str, ...] | None = None,
    max_sk: int | None = None,
) -> MergeResult:
    """Apply one SCD2 load of ``source`` (one row per key) at ``run_ts``.

    Returns the whole new dimension (closed rows updated, new versions
    appended) and the numbers of rows added and closed.  Two different source
    rows for one key raise.  The source is partitioned by the natural key once:
    the duplicate count and the join with the current versions reuse it.
    """
    key, sk = spec.natural_key, spec.surrogate_key
    ts = F.lit(run_ts).cast("timestamp_ntz")
    src = spec.typed(source.select(key, *spec.attributes)).dropDuplicates()
    src = src.withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy(key)))

    current = dim.filter(F.col("is_current")).select(sk, key, *spec.tracked)
    joined = src.alias("s").join(current.alias("c"), F.col(f"s.{key}") == F.col(f"c.{key}"), "left")
    is_new = F.col(f"c.{sk}").isNull()
    delta = joined.filter(is_new | _changed(spec.tracked, "s", "c") | (F.col("s._dups") > 1)).select(
        *[F.col(f"s.{c}") for c in (key, *spec.attributes)],
        F.col(f"c.{sk}").alias("_closed_sk"),
        F.col("s._dups").alias("_dups"),
    )
    start = max_key(dim, sk) if max_sk is None else max_sk
    keyed, added, totals = assign_keys_counted(
        delta, [key], sk, start=start, ordered=False,
        sums={"closed": F.col("_closed_sk").isNotNull().cast("long"), "dups": (F.col("_dups") > 1).cast("long")},
    )
    if totals["dups"]:
        raise ValueError(f"two different source rows share a {key} in the load at {run_ts}")
    if added == 0:
        return MergeResult(dim, 0, 0)

    order = spec.column_order(ordered_attrs)
    inserts = (
        keyed.withColumn("valid_from", ts)
        .withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        .withColumn("is_current", F.lit(True))
    )
    closes = keyed.filter(F.col("_closed_sk").isNotNull()).select(F.col("_closed_sk").alias(sk), F.lit(True).alias("_close"))
    kept = (
        dim.join(closes, sk, "left")
        .withColumn("valid_to", F.when(F.col("_close"), ts).otherwise(F.col("valid_to")))
        .withColumn("is_current", F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")))
        .drop("_close")
    )
    return MergeResult(kept.select(order).unionByName(inserts.select(order)), added, totals["closed"])


def scd2_history(log: DataFrame, spec: DimensionSpec, ts: str = "extracted_at", with_keys: bool = True) -> DataFrame:
    """Replay an extract log as if ``scd2_merge`` ran at every extract time.

    Each key's distinct states (at most one per extract, so a bounded count
    per key) are compared with the previous state; the windows are
    partitioned by the natural key.  Two different rows for one key at one
    extract time raise, as a single load would.  ``with_keys=False`` leaves
    the surrogate key NULL for readers that only need the versions.
    """
    key, sk = spec.natural_key, spec.surrogate_key
    reject_clashing_rows(log, key, ts)
    # A copy equals the row before it, so it opens no version.
    rows = spec.typed(log.select(key, *spec.attributes, ts))

    by_key = Window.partitionBy(key).orderBy(ts)
    prev = [F.lag(c).over(by_key).alias(f"_prev_{c}") for c in spec.tracked]
    staged = rows.select("*", F.row_number().over(by_key).alias("_n"), *prev)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in spec.tracked])
    versions = (
        staged.filter((F.col("_n") == 1) | changed)
        .withColumn("valid_from", F.col(ts))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(key, *spec.attributes, "valid_from", "valid_to", "is_current")
    )
    if not with_keys:
        return versions.withColumn(sk, F.lit(None).cast("long")).select(spec.column_order())
    keyed = assign_keys(versions, ["valid_from", key], sk, ordered=False)
    return keyed.select(spec.column_order())


def empty_dimension(spark, spec: DimensionSpec, source_schema: StructType) -> DataFrame:
    """A typed, empty dimension table for a first load."""
    from pyspark.sql.types import BooleanType, LongType, StructField, TimestampNTZType

    types = {f.name: f.dataType for f in source_schema.fields}
    fields = [StructField(spec.surrogate_key, LongType()), StructField(spec.natural_key, types[spec.natural_key])]
    for c in spec.attributes:
        t = spec.casts.get(c)
        fields.append(StructField(c, _parse_type(t) if t else types[c]))
    fields += [
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("is_current", BooleanType()),
    ]
    return spark.createDataFrame([], StructType(fields))


def _parse_type(t: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(t)
