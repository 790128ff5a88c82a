"""Table operators: insert-if-absent, update-from, column defaults, row hashes, spreading over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a whole row; NULLs count by their place, unlike in ``xxhash64`` alone."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def spread(df: DataFrame, key: list[str]) -> DataFrame:
    """``df`` dealt out by ``key`` over all shuffle partitions.

    Adaptive execution leaves these as they are instead of joining them into few large ones, which keeps what
    a task has to sort or hash small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: list[str], order_by: list[Column | str]) -> DataFrame:
    """Rows whose key is absent from ``target``; within the batch the first row per key wins.

    The batch window is partitioned by the table key, so each partition holds
    one key's offered rows.
    """
    w = Window.partitionBy(*key).orderBy(*order_by)
    first = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return first.join(target.select(*key), key, "left_anti")


def update_from(target: DataFrame, source: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Set ``columns`` of matched target rows from ``source`` (one row per key), NULLs included.

    Unmatched target rows keep their values; source rows without a target
    row are not added.
    """
    src = source.select(*key, *[F.col(c).alias(f"_src_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = target.join(src, key, "left")
    for c in columns:
        joined = joined.withColumn(c, F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)))
    return joined.drop("_matched", *[f"_src_{c}" for c in columns])


def with_defaults(df: DataFrame, schema: StructType, defaults: dict[str, Column]) -> DataFrame:
    """Conform ``df`` to ``schema``: omitted columns take their default (or NULL).

    Columns present in ``df`` keep their values, explicit NULLs included.
    """
    out = df
    for f in schema.fields:
        if f.name not in df.columns:
            out = out.withColumn(f.name, defaults.get(f.name, F.lit(None)).cast(f.dataType))
    return out.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
