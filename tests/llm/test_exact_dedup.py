from __future__ import annotations

import hashlib
import re

import pytest
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

from plantilla.llm.exact_dedup import exact_duplicates, sha256

TEXTS = ["a b", "a  b", "a\t\n b", None, "", "A b", " a b", "é b", "é b", "long " * 50_000, "long " * 50_000, "a b"]


def expected(texts: list[str | None]) -> set[tuple]:
    classes: dict[str, list[int]] = {}
    for i, text in enumerate(texts, 1):
        classes.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {(i, min(ids), len(ids), i == min(ids)) for ids in classes.values() for i in ids}


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text).cast("string")], ids=["sha256", "clashing"])
def test_equal_texts_are_one_class(spark, digest):
    found = exact_duplicates(documents(spark, TEXTS), digest)
    assert {tuple(row)[:4] for row in found.collect()} == expected(TEXTS)


def test_digest_is_of_the_normalised_text(spark):
    row = exact_duplicates(documents(spark, ["a \n é"])).first()
    assert row["text_sha256"] == hashlib.sha256("a é".encode()).hexdigest()


def test_one_text_in_most_rows(spark):
    texts = ["same text"] * 3000 + [f"text {i}" for i in range(1000)]
    found = exact_duplicates(documents(spark, texts).repartition(16))
    assert {tuple(row)[:4] for row in found.collect()} == expected(texts)


def test_null_ids_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (2, "a"), (3, "c"), (3, "c")], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(rows).collect()), key=str)
    assert found == [(0, 2, 2, False), (0, None, 1, True), (2, 2, 2, True), (3, 3, 2, True), (3, 3, 2, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
