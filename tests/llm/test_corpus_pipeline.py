from __future__ import annotations

import corpus_pipeline
from corpus import documents, words

from plantilla.llm.tables import stored


def test_stages_keep_the_columns_and_the_clean_documents(spark, tmp_path):
    clean = [" ".join(words(80, i)) for i in range(40)]
    texts = clean + [clean[0].replace(" ", "  "), clean[1] + " end", "12 34", None, ""]
    docs = documents(spark, texts).selectExpr("*", "if(doc_id < 30, 'aa', null) lang", "'s' source")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 41)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, str(tmp_path)), name)
        assert out.columns == docs.columns
        assert stage(spark, docs.filter("false"), str(tmp_path)).count() == 0
        docs = out
    assert {r["doc_id"] for r in docs.collect()} == set(range(1, 41))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 40


def test_text_in_neither_of_two_languages_goes(spark, tmp_path):
    known = [" ".join(words(40, i, "abcdefg" if i % 2 else "hijklmn")) for i in range(100)]
    docs = documents(spark, [*known, " ".join(words(40, 0, "αβγδεζ"))])
    docs = docs.selectExpr("*", "case when doc_id > 100 then null when doc_id % 2 = 0 then 'aa' else 'bb' end lang")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 101))


def test_mixing_keeps_good_documents_when_poor_ones_are_few(spark, tmp_path):
    good = [" ".join(words(80, i)) for i in range(200)]
    poor = [" ".join(f"{w.upper()}#!%" for w in words(40 + i, i)) for i in range(8)]
    labels = spark.createDataFrame([(i + 1, int(i < 200)) for i in range(208)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.mix_by_quality(spark, documents(spark, good + poor), str(tmp_path)).count() == 208


def test_whole_run(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf001)
    kept = found.select("doc_id").distinct().count()
    assert found.count() == kept and 0.8 * docs.count() < kept <= docs.count()
