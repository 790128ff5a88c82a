from __future__ import annotations

import random

import numpy as np
import pytest
from corpus import SCHEMA, documents, words

from plantilla.llm.components import connected_components
from plantilla.llm.near_dedup import across_parts, near_duplicates
from plantilla.llm.shingles import shingles


def shingle_set(text: str | None, width: int) -> set[tuple]:
    found = [w.translate({i: i + 32 for i in range(65, 91)}) for w in (text or "").replace(" ", "_").split()]
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def expected(texts: list[str | None], width: int) -> set[tuple]:
    sets = {i: shingle_set(text, width) for i, text in enumerate(texts, 1)}
    links = []
    for a, left in sets.items():
        for b, right in sets.items():
            both = len(left & right)
            if a < b and both and 100 * both >= 80 * len(left | right):
                links.append((a, b))
    low = components(links, list(sets))
    return {(i, len(sets[i]), low[i], low[i] == i) for i in sets}


def edited(text: list[str], edits: int, seed: int) -> str:
    draw, copy = random.Random(seed), list(text)
    for at in draw.sample(range(len(copy)), edits):
        copy[at] = f"edit{seed}x{at}"
    return " ".join(copy)


@pytest.mark.parametrize("width", [4, 5])
def test_components_equal_brute_force(spark, width):
    base, passage = words(120, 1), words(40, 2)
    texts = [" ".join(base), " ".join(base).upper(), None, "", "   ", "one", "ONE", "two words", "two\twords", "a b c d", "a b c"]
    # Near copies with few to many edits: some are linked to the original, some over others, some not.
    texts += [edited(base, edits, seed) for seed in range(60) for edits in [1 + seed % 7]]
    texts += [" ".join(words(60, 100 + i) + passage) for i in range(60)]  # share a passage, no more
    texts += [" ".join(words(3000, 5)), " ".join(words(3000, 5)[:-1]), "é b c d e f", "É b c d e f"]
    found = near_duplicates(documents(spark, texts), width=width)
    assert {tuple(row) for row in found.collect()} == expected(texts, width)


def test_links_just_at_the_threshold(spark):
    # 16 common shingles of 20, and 15 of 19: 80 per cent and a little less.
    left = [f"w{i}" for i in range(22)]
    texts = [" ".join(left[:22]), " ".join(left[:20])] + [" ".join(left[:18] + ["x", "y"]), " ".join(left[:18] + ["p", "q"])]
    found = near_duplicates(documents(spark, texts), width=4)
    assert {tuple(row) for row in found.collect()} == expected(texts, 4)


def met(spark, texts: list[str]) -> set[tuple]:
    """The pairs to compare when every text is a part of its own."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = rows.selectExpr("doc_id as id", "doc_id as part")
    return {tuple(pair) for pair in across_parts(members, rows, 4, 80).collect()}


def test_pages_of_one_template_do_not_meet(spark):
    template = words(120, 7)
    assert met(spark, [" ".join(template + words(20, 1000 + i, "uvwxyz")) for i in range(400)]) == set()


def test_sets_of_all_sizes_meet_if_similar(spark):
    draw, base = random.Random(5), words(90, 6)
    texts = [" ".join(base[draw.randint(0, 12) : 90 - draw.randint(0, 12)] + words(draw.randint(0, 8), i)) for i in range(150)]
    sets = [shingle_set(text, 4) for text in texts]
    similar = {(a, b) for b in range(150) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) > 1000
    assert similar <= met(spark, texts)


def test_empty_table_and_low_threshold(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    with pytest.raises(ValueError, match="80"):
        near_duplicates(empty, percent=70)


def test_null_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "x")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(rows).collect()} == {(None, 2, 4, False), (4, 2, 4, True), (None, 1, None, True)}


def test_shingles_match_words():
    for seed in range(50):
        text = " ".join(words(seed * 3, seed, "ab"))
        assert len(shingles(text, 3)) == len(shingle_set(text, 3))
    assert np.array_equal(shingles("A b\nc", 2), shingles(" a  B c", 2))


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    links += [(draw.randint(300, 360), draw.randint(300, 360)) for _ in range(50)]
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {n: c for n, c in components(links, sorted({x for e in links for x in e})).items() if n in nodes}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
