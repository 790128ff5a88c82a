"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are turned into integers and dealt into blocks, each of which becomes an index.  It has a
posting segment for every pair of a dimension and an impact that occur: the vectors whose
component in this dimension has this impact.  An impact stands for the components whose size begins with
the same three binary digits, so there are few of them, however large a component is.

A search takes the segments from the highest impact down and adds what each contributes to the
scores.  What is still missing from a score is at most the length of the query times the length of
what the segments so far leave of the vector.  The search stops once this bound rules out so many
vectors that scoring the others exactly takes less work than the segments left.

Every vector is sent to one block only; the queries are sent to each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantilla.llm.tables import read, stored

SCALE = 1024
BLOCK_ROWS = 16384
QUERY_ROWS = 128
ROUNDING = 2.0**-22  # more than single precision can lose of a score for each component, as a share of both lengths


def integers(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the vectors that take part, with ``x`` as ``floor(1024 * component)``."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, np.asarray(x, float)) for i, x in zip(batch["vec_id"], batch["embedding"], strict=True) if x is not None]
            rows = [(i, np.floor(SCALE * x).astype(np.int64)) for i, x in rows if len(x) and np.isfinite(x).all()]
            yield pd.DataFrame(rows, columns=["vec_id", "x"])

    given = vectors.filter("vec_id is not null and embedding is not null and not exists(embedding, c -> c is null)")
    return given.select("vec_id", "embedding").mapInPandas(convert, "vec_id long, x array<long>")


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of ``width``: shorter ones end in zeros, longer ones are cut."""
    out = np.zeros((len(rows), width), np.int64)
    for i, x in enumerate(rows):
        out[i, : len(x)] = x[:width]
    return out


class ImpactIndex:
    """The vectors of one block, as posting segments in the order of their impact."""

    def __init__(self, block: pd.DataFrame, k: int):
        block = block.sort_values("vec_id")
        x = matrix(block["x"], block["x"].map(len).max())
        # Equal vectors have equal scores, so no query has more than its k smallest ids, itself left out.
        content = pd.Series([row.tobytes() for row in x])
        first = (content.groupby(content).cumcount() <= k).to_numpy()
        self.k, self.ids, self.x = k, block["vec_id"].to_numpy()[first], x[first]

        at_vector, at_dimension = np.nonzero(self.x)
        component = self.x[at_vector, at_dimension].astype(float)
        fraction, exponent = np.frexp(np.abs(component))
        impact = np.ldexp(np.floor(fraction * 8) / 8 + 1 / 16, exponent)
        order = np.lexsort((at_vector, at_dimension, -impact))
        at_vector, at_dimension, impact = at_vector[order], at_dimension[order], impact[order]
        signed = np.copysign(impact, component[order])

        # Segments come in stages, each with what may be missing from every vector's score after it, and
        # the components to come.  Lengths are shares of the longest, and scores are those of queries of length 1.
        self.stages: list[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, int]] = []
        rest = self.x.astype(float)
        length = before = np.linalg.norm(rest, axis=1)
        longest = length.max()
        ends = np.flatnonzero((np.diff(impact) != 0) | (np.diff(at_dimension) != 0)) + 1
        start, segments = 0, []
        for end in [*ends, len(impact)] if len(impact) else []:
            rows, dimension = at_vector[start:end], at_dimension[start]
            segments.append((dimension, rows, (signed[start:end, None] / longest).astype(np.float32)))
            rest[rows, dimension] -= signed[start:end]
            last = end == len(impact)
            if last or impact[end] != impact[start]:
                left = np.linalg.norm(rest, axis=1)
                if last or left.sum() <= before.sum() / 2:
                    missing = (left + ROUNDING * rest.shape[1] * length) / longest
                    self.stages.append((segments, missing[:, None].astype(np.float32), len(impact) - end))
                    before, segments = left, []
            start = end

    def best(self, queries: pd.DataFrame) -> pd.DataFrame:
        """Every query's ``k`` best vectors of the block: ``(query_id, vec_id, score)``."""
        q = matrix(queries["x"], self.x.shape[1])
        asked = queries["vec_id"].to_numpy()
        weights = (q.T / np.maximum(np.linalg.norm(q.astype(float), axis=1), 1)).astype(np.float32)
        others = self.ids[:, None] != asked
        scores, possible = np.zeros(others.shape, np.float32), others
        top = min(self.k, len(self.ids))
        for segments, missing, to_come in self.stages:
            for dimension, rows, impacts in segments:
                scores[rows] += impacts * weights[dimension]
            sure = np.where(others, scores - missing, -np.inf)
            least = np.partition(sure, -top, axis=0)[-top]
            possible = others & (scores + missing >= least)
            if possible.sum() * q.shape[1] <= to_come * len(asked):
                break
        at_vector, at_query = np.nonzero(possible)
        exact = np.empty(len(at_query), np.int64)
        for i in range(0, len(exact), 1 << 16):
            part = slice(i, i + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", q[at_query[part]], self.x[at_vector[part]])
        found = pd.DataFrame({"query_id": asked[at_query], "vec_id": self.ids[at_vector], "score": exact})
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(self.k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, the query itself excepted.

    Both tables need ``vec_id`` (integer, unique) and ``embedding`` (array of numbers); other columns are
    ignored.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by the
    smaller id.  A query with fewer candidates gets all of them.  Rows with a null id, and vectors
    that are null, empty or hold a null or non-finite component, take no part.  Vectors of different
    lengths are compared as if the shorter one ended in zeros.  Scores must fit a 64-bit integer.
    """
    asked, held = stored(integers(queries), "queries"), stored(integers(vectors), "vectors")
    blocks = held.count() // BLOCK_ROWS + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = held.select(block, F.lit(False).alias("asks"), "vec_id", "x")
    rows = rows.unionByName(asked.select(every_block, F.lit(True).alias("asks"), "vec_id", "x"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Index the vectors of a block, then answer the queries that follow them piece by piece."""
        current, parts, index = None, [], None
        for batch in batches:
            for (number, asks), part in batch.groupby(["block", "asks"]):
                if number != current:
                    current, parts, index = number, [], None
                if not asks:
                    parts.append(part)
                elif parts:
                    index = index or ImpactIndex(pd.concat(parts), k)
                    for start in range(0, len(part), QUERY_ROWS):
                        yield index.best(part.iloc[start : start + QUERY_ROWS])

    dealt = rows.repartitionById(blocks, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read(spark, base_dir, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
