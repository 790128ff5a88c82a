from __future__ import annotations

import random

from corpus import documents, words

from plantilla.llm.toxicity import Lexicon, Scorer, toxicity

# Made up for the test: nonsense terms stand for insults.
TERMS = ["grobnik", "zmalter", "vurpel", "knarrig"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_every_word_within_one_edit():
    draw = random.Random(2)
    terms = ["abcab", "bbbaa", "cabbage", "abccba", "aba"]
    lexicon = Lexicon(terms)
    for _ in range(5000):
        word = list(draw.choice(terms))
        for _ in range(draw.randint(0, 2)):
            word[draw.randrange(len(word))] = draw.choice(["", "c", "ab", "x"])
        word = "".join(word)
        near = min((edits(word, t), t) for t in terms if len(t) >= 5 or t == word)
        found = lexicon.find(word)
        assert (found is None) == (near[0] > 1)
        assert found is None or (found[1] == near[0] == edits(word, found[0]))


def test_quotation_counts_less():
    scorer = Scorer(TERMS)
    plain, quoted = scorer.features("you are a grobnik now"), scorer.features('they said "grobnik" to us now')
    assert 0 < quoted[0] < plain[0]
    assert scorer.features("what a gr0bnik!")[:2] == (0.0, plain[0])
    assert scorer.features(None) == scorer.features("") == (0.0,) * 5


def corpus(n: int, seed: int) -> tuple[list[str], list[int]]:
    draw, texts, toxic = random.Random(seed), [], []
    for i in range(n):
        text, bad = words(60, 1000 * seed + i), i % 3 == 0
        for _ in range(3 if bad else 0):
            text.insert(draw.randrange(60), draw.choice(TERMS))
        texts.append(" ".join(text))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_texts(spark):
    texts, toxic = corpus(300, 1)
    unseen, wanted = corpus(90, 2)
    unseen = [text.replace("grobnik", "grobnk").replace("vurpel", "Vurpel,") for text in unseen] + ["", None, "x " * 100_000]
    labels = spark.createDataFrame(list(enumerate(toxic, 1)) + [(9999, 1), (1000, None)], "doc_id long, toxic int")
    found = toxicity(documents(spark, unseen, 500), documents(spark, texts), labels)
    score = {r["doc_id"]: r["score"] for r in found.collect()}
    assert len(score) == 93 and all(0 <= s <= 1 for s in score.values())
    assert [int(score[500 + i] >= 0.7) for i in range(93)] == wanted + [0, 0, 0]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {tuple(r) for r in toxicity(docs, docs, labels).collect()} == {(1, 0.0), (2, 0.0)}
    assert toxicity(docs.filter("false"), docs, labels).count() == 0
