from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from corpus import documents

from plantilla.llm.spelling import spelling_variants, word_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    """Every pair of words compared."""
    out, forms = {}, {}
    for word, n in counts.items():
        close = sorted((-m, w) for w, m in counts.items() if near(word, w))
        forms[word] = close[0][1] if close and -close[0][0] >= 5 * n else None
        out[word] = [forms[word], word, n, len(close), counts[forms[word]] if forms[word] else None]
    for word in out:
        while forms[out[word][1]]:
            out[word][1] = forms[out[word][1]]
    return {word: tuple(row) for word, row in out.items()}


def found(spark, counts):
    rows = spark.createDataFrame([(w, n, 1, 2) for w, n in counts.items()], "word string, n long, id int, other int")
    return {r[0]: tuple(r[1:]) for r in spelling_variants(rows.repartition(3)).collect()}


def test_every_pair_compared(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choices("aabé\U0001f600", k=draw.randint(1, 6))): 5 ** draw.randint(1, 6) + draw.randint(0, 1) for _ in range(700)}
    assert found(spark, counts) == expected(counts)


def test_runs_of_one_letter(spark):
    long = "a" * 30_000
    counts = {long: 5, long + "a": 30, long + "ab": 200, "b" + long: 7, "": 5, "a": 25}
    assert found(spark, counts) == expected(counts)


def test_empty_and_null_words(spark):
    assert found(spark, {}) == {}
    rows = spark.createDataFrame([(None, 5), ("abc", 9)], "word string, n long")
    assert [tuple(r) for r in spelling_variants(rows).collect()] == [("abc", None, "abc", 9, 0, None)]


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Éclair éclair ÉCLAIR eclair×÷ŁŁ aßß-aßß", "abc1abc ABC\nabc", "x" * 100_000] * 3
    texts += ["abcdef " * 50_000 + "zz"] * 2
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    rows = word_counts(documents(spark, texts), least_chars=3, least_count=3).collect()
    assert {r["word"]: r["n"] for r in rows} == {w: n for w, n in words.items() if len(w) >= 3 and n >= 3}


def test_forms_cannot_go_in_circles(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
