"""Surrogate keys: dense, ordered, reproducible and computed without a single-task sort.

Rows are range-partitioned on the order key and sorted inside each partition.
``monotonically_increasing_id`` then numbers rows inside each partition, and a
tiny per-partition count table (one row per partition, so its size is bounded
by the partition count) turns those local numbers into global ranks.  The
ranged frame is checkpointed first so both passes see the same placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_checkpoint_dir(df: DataFrame) -> None:
    """Fail early when the session names no reliable checkpoint folder."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )


def assign_keys(
    df: DataFrame,
    order_by: list[str | Column],
    name: str,
    start: int = 0,
    num_partitions: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Add ``name`` = start + 1-based rank of each row in ``order_by`` order.

    With a unique order key the keys are the same at any partitioning and
    input order, and run start+1 .. start+n without gaps.
    """
    return assign_keys_counted(df, order_by, name, start, num_partitions, ordered=ordered)[0]


def assign_keys_counted(
    df: DataFrame,
    order_by: list[str | Column],
    name: str,
    start: int = 0,
    num_partitions: int | None = None,
    sums: dict[str, Column] | None = None,
    ordered: bool = True,
) -> tuple[DataFrame, int] | tuple[DataFrame, int, dict[str, int]]:
    """``assign_keys`` that also returns the row count, and optional column sums.

    The counts come from the same per-partition table that places the keys,
    so they cost no extra pass over the data.  With ``ordered=False`` keys are
    unique and dense but follow the existing partitioning (each partition
    sorted by ``order_by``), which saves the range-partitioning pass; use it
    where key values are free, such as fact ids and version keys.
    """
    require_checkpoint_dir(df)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order_by) if ordered else df
    ranged = (
        placed.sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    extra = [F.sum(c).alias(f"_sum_{k}") for k, c in (sums or {}).items()]
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"), *extra)
    # One row per partition: a size bounded by the partition count.
    rows = sorted(counts.collect(), key=lambda r: r["_pid"])
    offsets, total = [], 0
    for r in rows:
        offsets.append((r["_pid"], total - r["_base"]))
        total += r["_n"]
    spark = df.sparkSession
    shift = spark.createDataFrame(offsets, "_pid int, _shift long") if offsets else spark.createDataFrame([], "_pid int, _shift long")
    keyed = (
        ranged.join(F.broadcast(shift), "_pid")
        .withColumn(name, (F.lit(start) + F.col("_shift") + F.col("_mid") + 1).cast("long"))
        .drop("_pid", "_mid", "_shift")
    )
    if sums is None:
        return keyed, total
    totals = {k: int(sum((r[f"_sum_{k}"] or 0) for r in rows)) for k in sums}
    return keyed, total, totals


def max_key(df: DataFrame, name: str) -> int:
    """Largest stored key, 0 for an empty table."""
    v = df.agg(F.max(name)).first()[0]
    return int(v) if v is not None else 0


def with_previous(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    columns: list[str],
    prefix: str = "previous_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = the previous row's ``c`` within each ``partition_by`` group, in ``order_by`` order.

    The result equals ``lag(c)`` over a window partitioned by the group, but
    no group has to fit in one task: rows get a gapless global sequence
    number from range partitioning on (group, order), which spreads a hot
    group over many partitions, and each row meets its predecessor through an
    equi-join on that unique number.  The order should be unique per group.
    """
    seq = assign_keys(df, [*partition_by, *order_by], "_seq", num_partitions=num_partitions)
    prev = seq.select(
        (F.col("_seq") + 1).alias("_seq"),
        *[F.col(k).alias(f"_prev_key_{i}") for i, k in enumerate(partition_by)],
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    same = F.lit(True)
    for i, k in enumerate(partition_by):
        same = same & F.col(k).eqNullSafe(F.col(f"_prev_key_{i}"))
    return seq.join(prev, "_seq", "left").select(
        *df.columns, *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in columns]
    )

