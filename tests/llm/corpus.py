"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, digest string, id long, n int, row string, content string"


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 1) -> DataFrame:
    """One row per text; the further columns bear names that operators use themselves."""
    rows = [(first_id + i, text, "x", -1, 7, None, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(n: int, seed: int, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]
