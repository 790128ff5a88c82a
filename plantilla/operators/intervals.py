"""Date-interval operators: merge, overlap counts and calendar splits.

A member with very many spells (a pool record can hold a tenth of all rows)
must not land whole in one task.  The operators therefore first reduce
spells to per-(member, date) event counts with a grouped aggregate, which
Spark combines map-side; the per-member windows that follow see at most two
rows per distinct calendar date, a bound set by the calendar span rather
than by the number of spells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import inclusive_days


def merge_spells(spells: DataFrame, group: list[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Merge overlapping or adjacent spells per group into episodes.

    Returns group columns, ``episode_start``, ``episode_end``, ``spells`` (how
    many were merged) and inclusive ``days``.  Spells must have end >= start.
    """
    events = spells.select(*group, F.col(start).alias("_d"), F.lit(1).alias("_delta"), F.lit(1).alias("_starts")).unionByName(
        spells.select(*group, F.date_add(F.col(end), 1).alias("_d"), F.lit(-1).alias("_delta"), F.lit(0).alias("_starts"))
    )
    per_day = events.groupBy(*group, "_d").agg(F.sum("_delta").alias("_delta"), F.sum("_starts").alias("_starts"))
    w = Window.partitionBy(*group).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = per_day.withColumn("_active", F.sum("_delta").over(w))
    marked = active.withColumn("_opens", ((F.col("_active") - F.col("_delta") == 0) & (F.col("_starts") > 0)).cast("int"))
    numbered = marked.withColumn("_episode", F.sum("_opens").over(w))
    return (
        numbered.groupBy(*group, "_episode")
        .agg(
            F.min(F.when(F.col("_opens") == 1, F.col("_d"))).alias("episode_start"),
            F.max(F.when(F.col("_active") == 0, F.col("_d"))).alias("_closed_on"),
            F.sum("_starts").cast("long").alias("spells"),
        )
        .withColumn("episode_end", F.date_sub(F.col("_closed_on"), 1))
        .withColumn("days", inclusive_days("episode_start", "episode_end"))
        .select(*group, "episode_start", "episode_end", "spells", "days")
    )


def overlap_counts(
    spells: DataFrame, group: list[str], id_col: str, start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """For each spell, how many other spells of its group intersect it.

    others(a) = #{b: b.start <= a.end} - #{b: b.end < a.start} - 1, both
    counts read from per-(group, date) running totals, so no pairs are built.
    """
    marks = spells.select(*group, F.col(start).alias("_d"), F.lit(1).alias("_s"), F.lit(0).alias("_e")).unionByName(
        spells.select(*group, F.col(end).alias("_d"), F.lit(0).alias("_s"), F.lit(1).alias("_e"))
    )
    per_day = marks.groupBy(*group, "_d").agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e"))
    w = Window.partitionBy(*group).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select(
        *group, "_d", F.sum("_s").over(w).alias("_cum_s"), (F.sum("_e").over(w) - F.col("_e")).alias("_ends_before")
    )
    at_end = totals.select(*group, F.col("_d").alias(end), "_cum_s")
    at_start = totals.select(*group, F.col("_d").alias(start), "_ends_before")
    return (
        spells.select(id_col, *group, start, end)
        .join(at_end, [*group, end])
        .join(at_start, [*group, start])
        .select(id_col, *group, (F.col("_cum_s") - F.col("_ends_before") - 1).cast("long").alias("overlaps"))
    )


def split_by_month(df: DataFrame, start: str, end: str, month: str = "month", days: str = "days") -> DataFrame:
    """One row per input row and calendar month it touches, with its days in that month."""
    months = F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"), F.expr("interval 1 month"))
    exploded = df.withColumn(month, F.explode(months))
    lo = F.greatest(F.col(start), F.col(month))
    hi = F.least(F.col(end), F.last_day(F.col(month)))
    return exploded.withColumn(days, inclusive_days(lo, hi))


def split_by_year(df: DataFrame, start: str, end: str, year: str = "year") -> DataFrame:
    """One row per input row and calendar year it touches, with clipped ``_lo``/``_hi`` dates."""
    years = F.sequence(F.year(F.col(start)), F.year(F.col(end)))
    exploded = df.withColumn(year, F.explode(years))
    y0 = F.make_date(F.col(year), F.lit(1), F.lit(1))
    y1 = F.make_date(F.col(year), F.lit(12), F.lit(31))
    return exploded.withColumn("_lo", F.greatest(F.col(start), y0)).withColumn("_hi", F.least(F.col(end), y1))


def month_series(spark, first: str, last: str, name: str = "month") -> DataFrame:
    """Every month start from ``first`` to ``last`` (ISO dates), as a small frame."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("interval 1 month"))).alias(name)
    )
