"""Exact duplicates: documents whose texts are equal but for the white space between words.

Equal texts are combined in three steps, each of which compares the whole text:

1. every input partition combines its own copies (the map side of the grouping);
2. what is left meets by digest.  The few digests that hold a large share of all
   rows are salted, so their copies meet in several tasks instead of one;
3. the winners of those salts are combined into one.

Each text is shuffled at most once, apart from the salted winners.  After that only
ids and digests move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.tables import WHITE_SPACE, read, stored, text_or_empty

# A digest with more than this fraction of all rows is salted; at most 1,000 digests can have it.
HOT_SHARE = 1 / 1000
SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Class of equal texts of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``keep_id`` (smallest id of the class), ``group_size``, ``kept``
    and ``text_sha256`` (the digest of the text with white space collapsed).

    A null text counts as empty, and all empty texts are equal.  Rows that repeat an id and
    its text share one answer.  A null id is never the smallest unless its class has no other.
    Two texts with one digest stay apart.
    """
    texts = docs.select("doc_id", F.regexp_replace(text_or_empty("text"), WHITE_SPACE, " ").alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    ids = stored(texts.select("doc_id", "digest"), "digests")

    hot = ids.groupBy("digest").count().filter(F.col("count") > F.lit(ids.count() * HOT_SHARE))
    hot = hot.select("digest", F.lit(True).alias("hot"))
    merged = (
        texts.join(F.broadcast(hot), "digest", "left")
        .withColumn("salt", F.when(F.col("hot"), F.pmod(F.spark_partition_id(), F.lit(SALTS))))
        .groupBy("digest", "hot", "salt", "content")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    )
    # An unsalted class is whole already: its first id keeps it apart without its text.
    groups = stored(
        merged.groupBy(
            "digest",
            F.when(F.col("hot"), F.col("content")).alias("content"),
            F.when(F.col("hot").isNull(), F.col("first_id")).alias("whole"),
        )
        .agg(F.min("first_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", "keep_id", "group_size"),
        "groups",
    )
    clashes = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if clashes.isEmpty():
        found = ids.join(groups, "digest")
    else:
        found = ids.join(clashes, "digest", "anti").join(groups, "digest")
        found = found.unionByName(_by_content(texts, clashes))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _by_content(texts: DataFrame, clashes: DataFrame) -> DataFrame:
    """Classes of the rows whose digest stands for several texts, found by text."""
    rows = stored(texts.join(clashes, "digest", "semi"), "clashes")
    classes = rows.groupBy("digest", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(classes, ["digest", "content"]).select("digest", "doc_id", "keep_id", "group_size")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read(spark, base_dir, "documents"))
