from __future__ import annotations

from corpus import words
from pyspark.sql import functions as F

from plantilla.llm.language_id import fit, labelled_sample, predicted

# Made-up languages with letters of their own, some of them shared.
LETTERS = {"aa": "abcdefg", "bb": "defghijk", "cc": "éèàüß", "dd": "жзиклм"}
SCHEMA = "doc_id long, text string, lang string, score double, found string"


def texts(seed: int, n: int) -> list[tuple]:
    return [(i, " ".join(words(30, seed + 7 * i, LETTERS[lang])), lang, 0.0, "") for i in range(n) for lang in LETTERS]


def test_held_out_accuracy_and_odd_texts(spark):
    labelled = texts(1, 60) + [(900, None, "aa", 0.0, ""), (901, "abc", None, 0.0, ""), (902, "", "bb", 0.0, "")]
    model = fit(spark.createDataFrame(labelled, SCHEMA))
    assert model.languages == sorted(LETTERS)
    assert (model.weights == 0).mean() > 0.5  # the absolute penalty leaves most weights at zero
    unseen = spark.createDataFrame(texts(5000, 50), SCHEMA)
    found = unseen.select("lang", predicted(F.col("text"), model).alias("p")).select("lang", "p.*").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert model.predict("ЖЗИ " * 200_000)[0] == "dd"
    for text in (None, "", " \n", "123 !?", "¿ 4"):
        assert model.predict(text) == ("und", 0.0)


def test_without_labels_nothing_is_known(spark):
    assert fit(spark.createDataFrame([(1, "abc", None, 0.0, "")], SCHEMA)).predict("abc") == ("und", 0.0)
    assert fit(spark.createDataFrame([], SCHEMA)).predict("abc") == ("und", 0.0)


def test_every_language_is_learned(spark):
    names = [f"l{i:03}" for i in range(130)]
    rows = [(i, " ".join(words(20, i)), lang, 0.0, "") for i, lang in enumerate(names * 2)]
    assert fit(spark.createDataFrame(rows, SCHEMA)).languages == names


def test_copies_take_no_places_in_the_sample(spark):
    copied = spark.range(50_000).selectExpr("'aa' lang", "'abc abd' text")
    others = spark.createDataFrame([(lang, " ".join(words(9, i))) for i in range(50) for lang in ("aa", "bb")], "lang string, text string")
    found = labelled_sample(copied.union(others))["lang"].value_counts()
    assert dict(found) == {"aa": 51, "bb": 50}


def test_sample_is_large_and_compact(spark):
    many = spark.range(8000).selectExpr("'aa' lang", "translate(id, '0123456789', 'abcdefghij') text")
    found = labelled_sample(many)
    assert 3600 < len(found) < 4400
    assert all(isinstance(value, bytes | bytearray) for value in found["columns"])
