from __future__ import annotations

import random

import numpy as np
import pandas as pd

from plantilla.llm import vector_search
from plantilla.llm.vector_search import ImpactIndex, top_k

SCHEMA = "vec_id long, embedding array<float>, x string, rank int"


def brute_force(rows: list[tuple], asked: set[int], k: int) -> set[tuple]:
    whole = {}
    for i, values in rows:
        if i is not None and values and all(v is not None and np.isfinite(v) for v in values):
            whole[i] = np.floor(1024 * np.array(values, np.float32).astype(float)).astype(int)
    out = set()
    for q in asked & whole.keys():
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(16)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)]  # one vector many times: ties
    rows += [(400, None), (401, [None, 1.0]), (402, [float("nan")] * 16), (403, [float("inf")] * 16), (404, []), (None, [1.0] * 16)]
    rows += [(405, [0.0] * 16), (406, [0.5] * 4), (407, [3.0] * 20)]
    vectors = table(spark, rows)
    found = top_k(vectors.filter("vec_id % 20 = 0"), vectors)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, {i for i, _ in rows if i is not None and i % 20 == 0}, 10)


def test_fewer_candidates_than_asked_for_and_none(spark):
    rows = [(0, [0.1, 0.2]), (1, [0.3, -0.1]), (2, [0.0, 0.0])]
    vectors = table(spark, rows)
    assert {tuple(r) for r in top_k(vectors, vectors).collect()} == brute_force(rows, {0, 1, 2}, 10)
    assert top_k(vectors.filter("false"), vectors).count() == 0
    assert top_k(vectors.filter("vec_id = 1"), vectors.filter("vec_id = 1")).count() == 0


def test_huge_components_add_few_segments(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(8)]) for i in range(200)]
    rows += [(200, [1000.0] + [0.1] * 7), (201, [-1e6] * 8), (202, [0.0] * 8), (203, [0.0] * 7 + [1e5])]
    vectors = table(spark, rows)
    found = top_k(vectors.filter("vec_id % 20 = 0 or vec_id > 199"), vectors)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, {i for i, _ in rows if i % 20 == 0 or i > 199}, 10)

    def segments(values: list[tuple]) -> int:
        block = pd.DataFrame([(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in values], columns=["vec_id", "x"])
        return sum(len(part) for part, *_ in ImpactIndex(block, 10).stages)

    assert segments(rows) <= segments(rows[:200]) + 8 * 4


def test_search_stops_before_the_last_stage():
    block = pd.DataFrame({"vec_id": range(500), "x": list(np.random.default_rng(4).integers(-300, 300, (500, 16)))})
    index = ImpactIndex(block, 3)
    asked = block[:20]
    whole = index.best(asked)
    index.stages[-1] = ([(99, None, None)], None, 0)  # fails if it is reached
    assert index.best(asked).equals(whole)


def test_equal_vectors_are_indexed_a_few_times():
    block = pd.DataFrame({"vec_id": range(1000), "x": [np.array([5, -7])] * 1000})
    index = ImpactIndex(block, 10)
    assert list(index.ids) == list(range(11))
    assert list(index.best(block[3:4])["vec_id"]) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]
