"""Near-duplicate documents through an inverted join on MinHash signature coordinates.

Two documents whose shingle sets have a similarity (intersection over union) of ``s`` agree in
each of the ``COORDINATES`` signature values with probability ``s``.  Linked documents, at 0.8
or more, agree in at least ``MATCHES`` of them but for about one pair in 100,000 at exactly 0.8.

* Documents with equal shingle sets are one class; its smallest id stands for it from here on.
* A class is posted under each (coordinate, value) that another class has too, rarest first.
  Two classes that agree in ``MATCHES`` values must meet within the first
  ``COORDINATES - MATCHES + 1``; values beyond that prefix are skipped, and with them the very
  common ones that shared passages cause.
* Members of a posting list are first compared with two of them only, the one with the smallest
  id and the one whose values are the most common.  What this links is one component, and pairs
  within a component need no further comparison.
* Only lists with members of several components stay open.  Their members are posted again, now
  under their shingles and by the same rule.  The smaller set of a pair needs a shorter prefix
  than the larger one, so pages that share a template but have too many shingles of their own
  never meet.  What still meets is compared.  So a large group of near copies costs a few
  comparisons per member, not one per pair.
* Pairs are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from plantilla.llm.components import connected_components
from plantilla.llm.shingles import shingles
from plantilla.llm.tables import read, stored

COORDINATES = 48
MATCHES = 26
_FACTORS = np.random.default_rng(2).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("same_set", T.BinaryType()),
        T.StructField("signature", T.ArrayType(T.IntegerType())),
    ]
)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest product with each factor, cut to its upper half."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(items), 4096):
        np.minimum(least, (items[start : start + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set digest and signature of every document; both null for an empty set."""

    @F.pandas_udf(SKETCH)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(text, width)
            if len(items):
                rows.append((len(items), hashlib.blake2b(items, digest_size=16).digest(), signature(items)))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=SKETCH.names)

    return docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def rarest_shared(items: DataFrame, room: Column) -> DataFrame:
    """Prefix of every class's items: the ``room`` rarest, less those that no other class has.

    ``items`` has ``id``, ``n`` (how many items the class has) and ``item``.  ``place`` is an item's
    place among all of its class, rarest first.  ``typical`` grows with how common a class's items are.
    """
    counted = items.withColumn("classes", F.count("*").over(Window.partitionBy("item"))).filter("classes > 1")
    of_class = Window.partitionBy("id")
    # Items of one class alone are the rarest, so they come before those counted here.
    alone = F.col("n") - F.count("*").over(of_class)
    place = alone + F.row_number().over(of_class.orderBy("classes", "item"))
    counted = counted.withColumns({"place": place, "typical": F.sum("classes").over(of_class)})
    return counted.filter(F.col("place") <= room).select("id", "n", "item", "place", "typical")


def agreeing(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that agree in enough coordinates and whose set sizes allow a link."""
    side = classes.select("id", "n_shingles", "signature")
    for end in ("a", "b"):
        pairs = pairs.join(side.toDF(end, f"n_{end}", f"signature_{end}"), end)
    equal = F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int"))
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    enough = F.aggregate(equal, F.lit(0), lambda total, x: total + x) >= MATCHES
    return pairs.filter((100 * small >= percent * large) & enough).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, left = a, shingles(text_a, width)
                right = shingles(text_b, width)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.loc[keep, ["a", "b"]]

    whole = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return whole.select("a", "b", "text_a", "text_b").mapInPandas(similar, "a long, b long")


def across_parts(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of members of different parts that may be similar enough, by their shingles."""

    @F.pandas_udf("array<long>")
    def items(column: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, width).view(np.int64) for text in column], dtype=object)

    lists = texts.withColumnRenamed("doc_id", "id").join(members, "id", "semi").select("id", items("text").alias("items"))
    n = F.size("items").alias("n")
    room = F.floor(F.col("n") * (100 - percent) / 100) + 1
    posted = rarest_shared(lists.select("id", n, F.explode("items").alias("item")), room).join(members, "id")
    # A set that is no larger than its partner has at least 2 * percent / (100 + percent) of its items in common.
    smaller = posted.filter(F.col("place") <= F.floor(F.col("n") * (100 - percent) / (100 + percent)) + 1)
    left, right = smaller.alias("l"), posted.alias("r")
    # At the rarest item that two classes share, only what follows it in both can be common too.
    common = 1 + F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place"))
    possible = 100 * common >= percent * (F.col("l.n") + F.col("r.n") - common)
    in_order = (F.col("l.n") < F.col("r.n")) | (F.col("l.n") == F.col("r.n")) & (F.col("l.id") < F.col("r.id"))
    met = left.join(right, (F.col("l.item") == F.col("r.item")) & in_order & (F.col("l.part") != F.col("r.part")) & possible)
    return met.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of linked documents for every document.

    ``docs`` needs ``doc_id`` (integer, unique) and ``text``.  Two documents are linked when their sets
    of ``width``-word shingles have at least ``percent`` per cent of their union in common;
    ``percent`` must be 80 or more.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (that id is its own).

    A text of fewer words is one shingle.  Null texts and texts without words have no shingles and
    are linked with nothing.  A document with a null id belongs to the component of those with its
    shingles, if any has an id, and is never the one that stays there.
    """
    if percent < 80:
        raise ValueError("the signature threshold is set for a similarity of 80 per cent or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(sketches(docs, width), "sketches")
    sets = sketched.filter("same_set is not null and doc_id is not null")
    firsts = stored(sets.groupBy("same_set").agg(F.min("doc_id").alias("id")), "classes")
    classes = sets.join(firsts.select(F.col("id").alias("doc_id")), "doc_id", "semi").withColumnRenamed("doc_id", "id")
    classes = stored(classes.dropDuplicates(["id"]), "signatures")
    values = classes.select("id", F.lit(COORDINATES).alias("n"), F.posexplode("signature").alias("coordinate", "value"))
    values = values.select("id", "n", F.xxhash64("coordinate", "value").alias("item"))
    posted = stored(rarest_shared(values, F.lit(COORDINATES - MATCHES + 1)), "postings")
    wanted = posted.select(F.col("id").alias("doc_id")).distinct()
    texts = stored(docs.join(wanted, "doc_id", "semi").dropDuplicates(["doc_id"]), "texts")

    middle = posted.groupBy("item").agg(F.min("id").alias("first"), F.max_by("id", "typical").alias("central"))
    pairs = posted.join(middle, "item").select("id", F.explode(F.array("first", "central")).alias("other"))
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).filter("a < b").distinct()
    links = stored(confirmed(stored(agreeing(pairs, classes, percent), "pairs"), texts, width, percent), "links")
    found = connected_components(links)

    part = F.coalesce("component", "id").alias("part")
    members = stored(posted.join(found, posted["id"] == found["node"], "left").select("item", "id", part), "members")
    mixed = members.groupBy("item").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    still_open = members.join(mixed, "item").select("id", "part").distinct()
    more = stored(across_parts(stored(still_open, "open"), texts, width, percent), "pairs")
    found = connected_components(links.unionByName(confirmed(more, texts, width, percent)))

    by_set = firsts.join(found, firsts["id"] == found["node"], "left")
    by_set = by_set.select("same_set", F.coalesce("component", "id").alias("component_id"))
    out = sketched.join(by_set, "same_set", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on four-word shingles."""
    return near_duplicates(read(spark, base_dir, "documents"), width=4, percent=80)
