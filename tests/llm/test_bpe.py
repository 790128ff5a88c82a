from __future__ import annotations

import gc
import hashlib
import os

from corpus import SCHEMA, documents, words

from plantilla.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)

TEXTS = ["Hello  World's é ñÑ 123", "a<|endoftext|>b <|EndOfText|> <|start oftext|>", None, "", " \t", "ΑΣ ΣΑΣ'S x'ſ 'll'llx", "İ ﬁ ½² ​ á"]
TEXTS += ["x y z\x1cw\x85v", "🙂👍🏽 !!?? ...", "e ́́", "w" * 20_000, " ".join(words(20_000, 1)), "Hello hello HELLO hello"]


def test_ids_and_text_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(bpe, "TABLE_WORDS", 50)  # several fresh tables within one task
    definition = bpe.load(PATH)
    whole = bpe.tokenizer(definition)
    found = {r["doc_id"]: r for r in bpe.tokenised(documents(spark, TEXTS), definition).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids and found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = whole.decode(ids, skip_special_tokens=False)
        assert found[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    assert bpe.tokenised(spark.createDataFrame([], SCHEMA), bpe.load(PATH)).count() == 0


def test_no_word_table_outlives_its_task(spark):
    """Workers are used again by other jobs, which would carry it along."""
    docs = documents(spark, TEXTS).coalesce(1)
    bpe.tokenised(docs, bpe.load(PATH)).write.format("noop").mode("overwrite").save()

    def left(batches):
        tables = sum(isinstance(o, bpe.WordTable) for o in gc.get_objects())
        for batch in batches:
            yield batch.assign(id=tables)

    assert {r["id"] for r in spark.range(8).repartition(8).mapInPandas(left, "id long").collect()} == {0}
