"""URL filters: rules on host and path, looked up in cascades of Bloom filters.

A rule fits its host and all subdomains of it where the URL's path starts with the rule's path.
The possible rules of a URL are therefore few keys: a suffix of its host and a prefix of its path,
in the shapes (labels of the host, length of the path) that occur among the rules.

The first filter of a cascade encodes the listed keys, the second those keys of the corpus that
the first takes for listed by mistake, the third the listed keys that the second claims, and so on
until no mistake is left.  All keys of the corpus have been tried, so the answer for each of them
is exact, and looking up a URL joins nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.shingles import mix
from plantilla.llm.tables import read, stored

# Rules for crawled pages: host, path, verdict.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
VERDICTS = ("block", "allow")  # of equal rules, the first of these wins
LEAST_BITS = 8  # for every key
# Filters that a worker holds at a time; larger rule lists are looked up in several passes.
MOST_BYTES = 256 << 20


@dataclass(frozen=True)
class Level:
    """One Bloom filter; ``salt`` makes each level of a cascade fail on other keys."""

    words: np.ndarray
    hashes: int
    salt: int

    @property
    def bits(self) -> int:
        return 64 * len(self.words)

    def places(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        at, step = mix(first + np.uint64(self.salt)), mix(second ^ np.uint64(self.salt)) | np.uint64(1)
        for _ in range(self.hashes):
            yield at % np.uint64(self.bits)
            at = at + step

    def claims(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for at in self.places(first, second):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def unsigned(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def filled(keys: DataFrame, n: int, bits: int, salt: int) -> Level:
    """A filter over the ``n`` keys ``(first, second)`` with ``bits`` bits for each."""
    empty = Level(np.zeros(ceil(n * bits / 64) or 1, np.uint64), max(1, round(bits * 0.69)), salt)
    size = len(empty.words)

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = Level(np.broadcast_to(np.uint64(0), size), empty.hashes, salt)
        for batch in batches:
            at = np.unique(np.concatenate(list(shape.places(unsigned(batch["first"]), unsigned(batch["second"])))))
            if len(at):
                word, start = np.unique(at >> np.uint64(6), return_index=True)
                mask = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), start)
                yield pd.DataFrame({"word": word.view(np.int64), "mask": mask.view(np.int64)})

    found = keys.select("first", "second").mapInPandas(marks, "word long, mask long")
    found = found.groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    empty.words[found["word"].to_numpy(np.int64)] = unsigned(found["mask"])
    return empty


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def lists(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first filter that doesn't claim it decides."""
        passed = np.zeros(len(first), int)
        still = np.arange(len(first))
        for level in self.levels:
            still = still[level.claims(first[still], second[still])]
            passed[still] += 1
        return passed % 2 == 1


def claimed(keys: DataFrame, level: Level) -> DataFrame:
    def those(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[level.claims(unsigned(batch["first"]), unsigned(batch["second"]))]

    return keys.mapInPandas(those, keys.schema)


def cascade(listed: DataFrame, corpus: DataFrame, bits: int) -> Cascade:
    """Filters that tell the ``listed`` keys from all other keys of ``corpus``; both ``(first, second)``."""
    level = filled(listed, listed.count(), bits, 1)
    levels = [level]
    met = claimed(corpus, level).distinct().join(listed.withColumn("is_listed", F.lit(True)), ["first", "second"], "left")
    met = stored(met.withColumn("is_listed", F.coalesce("is_listed", F.lit(False))), "claimed")
    encoded, others = met.filter("is_listed"), met.filter("not is_listed")
    while n := others.count():
        level = filled(others, n, LEAST_BITS, len(levels) + 1)
        levels.append(level)
        encoded, others = others, stored(claimed(encoded, level), "claimed")
    return Cascade(tuple(levels))


def address(url: Column) -> tuple[Column, Column]:
    """Host, its letters A-Z in lower case, and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def hashed(key: Column) -> list[Column]:
    """Two independent hashes, 128 bits together, that stand for a key."""
    return [F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second")]


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", most_bytes: int = MOST_BYTES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``; columns so named are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).  The longest rule that
    fits decides, of two equally long ones that with more host labels, of equal ones a ``block``.
    ``rule`` is its host and path, or null where none fits and ``default`` holds.

    A null URL or one without ``://`` has an empty host and path.  Rules with a null are ignored, as
    are those that can fit no URL: a host with ``/``, ``?`` or ``#``, a path that doesn't start with ``/``.
    The filters take ``most_bytes`` at most in a worker.  A longer list of rules is divided by key
    and looked up in as many passes as it needs.
    """
    host, path = address(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    rules = rules.select(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), "path", "verdict")
    rules = rules.filter(F.col("verdict").isin(*VERDICTS) & ~F.col("host").rlike("[/?#]") & F.col("path").rlike("^(/|$)"))
    listed = stored(rules.select("verdict", *hashed(F.concat("host", "path"))).distinct(), "rules")
    shapes = rules.select(labels(F.col("host")), F.length("path")).distinct().collect()
    sizes = {r["verdict"]: r["count"] for r in listed.groupBy("verdict").count().collect()}
    if not sizes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    # Shapes are few: they grow with the longest rule, not with the number of rules.
    possible = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(size).alias("size")) for n, size in shapes])
    possible = F.filter(possible, lambda s: (s["labels"] <= labels(F.col("host"))) & (s["size"] <= F.length("path")))

    def key(shape: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"])
        text = F.concat(suffix, F.substr("path", F.lit(1), shape["size"]))
        return F.struct(F.length(text).alias("size"), shape["labels"].alias("labels"), text.alias("text"))

    keys = F.transform(F.sort_array(F.transform(possible, key), asc=False), lambda k: k["text"])
    corpus = pages.select(F.explode(F.array_distinct(keys)).alias("key")).select(*hashed(F.col("key")))
    total = corpus.count()
    bits = {v: max(LEAST_BITS, ceil(1.44 * log2(max(2, total / n)))) for v, n in sizes.items()}
    # The second filter has about as many keys as the first, or fewer; the others are far smaller.
    passes = ceil(sum(2 * n * bits[v] / 8 for v, n in sizes.items()) / most_bytes)

    out = pages.select(F.struct(*pages.columns).alias("page"), keys.alias("keys"), F.lit(None).cast("int").alias("place"), F.lit("").alias("found"))
    for i in range(passes):
        mine = F.pmod("first", F.lit(passes)) == i
        cascades = [
            (v, cascade(listed.filter((F.col("verdict") == v) & mine).select("first", "second"), corpus.filter(mine), bits[v]))
            for v in VERDICTS
            if v in sizes
        ]
        firsts, seconds = F.transform("keys", lambda k: hashed(k)[0]), F.transform("keys", lambda k: hashed(k)[1])
        hit = first_listed(cascades, passes, i)(firsts, seconds)
        better = F.col("hit.place") < F.coalesce("place", F.lit(1 << 30))
        out = out.withColumn("hit", hit).select(
            "page",
            "keys",
            F.when(better, F.col("hit.place")).otherwise(F.col("place")).alias("place"),
            F.when(better, F.col("hit.verdict")).otherwise(F.col("found")).alias("found"),
        )
        if passes > 1:
            out = stored(out, "verdicts")
    rule = F.get("keys", F.col("place"))
    verdict = F.when(F.col("place").isNotNull(), F.col("found")).otherwise(default)
    return out.select("page.*", rule.alias("rule"), verdict.alias("verdict"))


def first_listed(cascades: list[tuple[str, Cascade]], passes: int, part: int):
    """A function of two arrays of hashes: place (from 0) and verdict of the first listed key, or nulls."""

    @F.pandas_udf("place int, verdict string")
    def search(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        sizes = first.str.len().to_numpy(np.int64)
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(ends - sizes, sizes)
        one, two = (np.concatenate([np.empty(0, np.int64), *column]).astype(np.int64) for column in (first, second))
        mine = np.flatnonzero(one % passes == part)
        found = np.full(len(row), None, object)
        for verdict, filters in reversed(cascades):
            found[mine[filters.lists(one[mine].view(np.uint64), two[mine].view(np.uint64))]] = verdict
        hits = np.flatnonzero(found != None)  # element by element
        rows, at = np.unique(row[hits], return_index=True)
        out = pd.DataFrame({"place": pd.array([None] * len(sizes), "Int32"), "verdict": None}, dtype=object)
        out.loc[rows, "place"] = place[hits[at]]
        out.loc[rows, "verdict"] = found[hits[at]]
        return out.astype({"place": "Int32"})

    return search


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages the page rules allow."""
    pages = read(spark, base_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_verdicts(pages, rules).drop("url")
