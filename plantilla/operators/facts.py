"""Incremental fact loads and their set-based replay.

A load binds each batch row to the version of its dimension member that is
current at load time, then appends it unless a fact stored *before* the load
has the same match key.  Equal rows inside one batch are all appended; the
same row in a later batch is dropped.  Nothing stored is updated.

Replay over a sequence of loads (backfill): a batch row's match key is
constant while neither the source record's state nor the member's version
changes, so each (record state, member version) overlap is a *segment* that
starts at the later of the two start times.  A match key enters the table at
the first load where any segment carries it, with every batch row of that
load that carries it; later loads find it stored.  A match key with a NULL
equals nothing stored, so such a row enters again at every load of its segment.

Segments are spread over the whole match key before they are compared, so the
rows of a member with very many records do not stay in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.operators.tables import spread

FAR_FUTURE = "9999-12-31 00:00:00"


def _far() -> Column:
    return F.lit(FAR_FUTURE).cast("timestamp_ntz")


def current_versions(dim: DataFrame, key: str, attrs: list[str], at: dt.datetime, prefix: str = "employee") -> DataFrame:
    """Versions that are current after the load ``at``, as (key, <prefix>_valid_from, attrs...)."""
    when = F.lit(at).cast("timestamp_ntz")
    return dim.filter((F.col("valid_from") <= when) & (when < F.coalesce("valid_to", _far()))).select(
        key, F.col("valid_from").alias(f"{prefix}_valid_from"), *attrs
    )


def new_facts(candidates: DataFrame, stored: DataFrame, match_cols: list[str]) -> DataFrame:
    """Candidates whose match key is not stored yet (rows equal within the batch all stay)."""
    return candidates.join(stored.select(*match_cols).dropDuplicates(), match_cols, "left_anti")


def state_intervals(log: DataFrame, key: list[str], ts: str = "extracted_at") -> DataFrame:
    """Distinct states per record with ``_from`` = their extract time and ``_to`` = the next one.

    Of the copies that one extract holds, the last is followed by another extract, and only it stays.
    The window is partitioned by the record key, whose rows are bounded by the number of extracts.
    """
    w = Window.partitionBy(*key).orderBy(ts)
    states = log.withColumn("_from", F.col(ts)).withColumn("_to", F.lead(ts).over(w))
    return states.filter("_to is null or _to <> _from")


def version_segments(
    states: DataFrame,
    versions: DataFrame,
    on: str,
    version_from: str = "valid_from",
    version_to: str = "valid_to",
) -> DataFrame:
    """Overlaps of record-state intervals with member-version intervals.

    ``_seg`` is the first load that sees the pair: the later of the two
    starts.  ``_until`` is the first that no longer does.  The join is an equi-join on ``on`` plus a range condition; a
    member has few versions, and adaptive execution splits hot join keys.
    """
    v = versions.alias("v")
    s = states.alias("s")
    cond = (
        (F.col(f"s.{on}") == F.col(f"v.{on}"))
        & (F.col("s._from") < F.coalesce(F.col(f"v.{version_to}"), _far()))
        & (F.col(f"v.{version_from}") < F.coalesce(F.col("s._to"), _far()))
    )
    until = F.least(F.coalesce("s._to", _far()), F.coalesce(f"v.{version_to}", _far()))
    # Members are hashed, so that their many records needn't be sorted.
    return s.join(v.hint("shuffle_hash"), cond, "inner").withColumns(
        {"_seg": F.greatest(F.col("s._from"), F.col(f"v.{version_from}")), "_until": until}
    )


def first_appearance(
    segments: DataFrame, match_cols: list[str], runs: list[dt.datetime], run_col: str = "loaded_at"
) -> DataFrame:
    """Rows that enter the table, each with the load (one of ``runs``) that inserts it in ``run_col``.

    ``run_col`` holds the segment's first load on entry and ``_until`` its end.
    """
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in match_cols])
    loads = F.array(*[F.lit(r).cast("timestamp_ntz") for r in runs]).cast("array<timestamp_ntz>")
    seen_by = F.filter(loads, lambda r: (r >= F.col(run_col)) & (r < F.col("_until")))
    entries = segments.withColumn(run_col, F.explode(F.when(complete, F.array(run_col)).otherwise(seen_by)))
    by_load = Window.partitionBy(*match_cols).orderBy(run_col)
    ranked = spread(entries, match_cols).withColumn("_rank", F.rank().over(by_load))
    return ranked.filter(~complete | (F.col("_rank") == 1)).drop("_rank", "_until")


def as_of_version(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    select: list[Column],
    how: str = "left",
    open_past: bool = False,
) -> DataFrame:
    """Attach the version of ``key`` valid at ``at``: valid_from <= at < valid_to.

    With ``open_past`` the first version of a member also covers everything
    before it.
    """
    v = versions
    if open_past:
        first = Window.partitionBy(key).orderBy("valid_from")
        v = v.withColumn("_lo", F.when(F.row_number().over(first) == 1, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).otherwise(F.col("valid_from")))
    else:
        v = v.withColumn("_lo", F.col("valid_from"))
    v = v.alias("ver")
    d = df.withColumn("_at", at).alias("d")
    cond = (
        (F.col(f"d.{key}") == F.col(f"ver.{key}"))
        & (F.col("ver._lo") <= F.col("d._at"))
        & (F.col("d._at") < F.coalesce(F.col("ver.valid_to"), _far()))
    )
    return d.join(v, cond, how).select("d.*", *select).drop("_at")
