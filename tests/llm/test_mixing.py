from __future__ import annotations

import numpy as np
import pytest
from corpus import documents, words

from plantilla.llm.mixing import mixed, mixture_rates

SCHEMA = "doc_id long, domain string, tokens int"


def corpus(spark):
    """Two thirds prose, one third shouted symbols; a third of the documents has a label."""
    texts = [" ".join(words(50 + i % 30, i)) if i % 3 else " ".join(f"{w.upper()}#!%" for w in words(60, i)) for i in range(600)]
    labels = [(i + 1, "prose" if i % 3 else "noise", 0) for i in range(200)] + [(7777, "prose", 0), (250, None, 0), (251, "other", 0)]
    return documents(spark, texts + ["", None, "w " * 50_000]), spark.createDataFrame(labels, SCHEMA)


@pytest.mark.parametrize(("share", "most"), [(0.9, 1.0), (0.5, 1.0), (0.2, 3.0)])
def test_expected_tokens_match_the_shares(spark, share, most):
    docs, labels = corpus(spark)
    found = mixture_rates(docs, labels, {"prose": share, "noise": 1 - share}, most)[0].collect()
    assert len(found) == 603
    totals = {d: sum(r["tokens"] * r["rate"] * r["domains"][d] for r in found) for d in ("prose", "noise")}
    assert totals["prose"] / sum(totals.values()) == pytest.approx(share, abs=0.01)
    assert all(0 <= r["rate"] <= most and abs(r["copies"] - r["rate"]) <= 1 for r in found)
    right = [(r["domains"]["prose"] > 0.5) == ((r["doc_id"] - 1) % 3 > 0) for r in found if r["doc_id"] <= 600]
    assert sum(right) >= 0.99 * len(right)


def test_shares_out_of_reach_are_reported(spark, caplog):
    """Labels dealt at random: no text belongs to one domain more than to the other."""
    docs = documents(spark, [" ".join(words(60, i)) for i in range(300)])
    labels = spark.createDataFrame([(i, "ab"[i * 7919 % 13 % 2], 0) for i in range(1, 301)], SCHEMA)
    rates, mixture = mixture_rates(docs, labels, {"a": 0.95, "b": 0.05})
    found = rates.collect()
    totals = {d: sum(r["tokens"] * r["rate"] * r["domains"][d] for r in found) for d in "ab"}
    assert mixture.aims == pytest.approx({"a": 0.95, "b": 0.05})
    assert mixture.reached == pytest.approx({d: total / sum(totals.values()) for d, total in totals.items()})
    assert mixture.reached["a"] < 0.94
    assert "not reached" in caplog.text


def test_scarce_limited_domain_costs_no_other_tokens(spark):
    docs, labels = corpus(spark)
    scarce = docs.filter("doc_id > 600 or (doc_id - 1) % 3 > 0 or doc_id < 40")
    shares = {"prose": 0.9, "noise": 0.1}
    found = mixture_rates(scarce, labels, shares, limited=["noise"])[0].collect()
    tokens = {d: sum(r["tokens"] * r["domains"][d] for r in found) for d in shares}
    assert 0 < tokens["noise"] < 0.1 * sum(tokens.values())
    assert {r["rate"] for r in found} == {1.0}
    # With more than its share, it is thinned out as before.
    free, bound = (mixture_rates(docs, labels, shares, limited=limited)[1].steps for limited in ((), ["noise"]))
    assert np.allclose(free, bound) and len(free)


def test_mixture_repeats_whole_rows(spark):
    docs, labels = corpus(spark)
    shares = {"prose": 0.2, "noise": 0.8}
    copies = {r["doc_id"]: r["copies"] for r in mixture_rates(docs, labels, shares, 3.0)[0].collect() if r["copies"]}
    out = mixed(docs, labels, shares, 3.0)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()} == copies


def test_without_labels_tokens_or_rows(spark):
    docs, labels = corpus(spark)
    none = labels.filter("false")
    shares = {"prose": 0.5, "noise": 0.5}
    assert mixture_rates(docs, none, shares)[0].count() == 603
    assert {r["rate"] for r in mixture_rates(documents(spark, ["", None]), labels, shares)[0].collect()} == {1.0}
    assert mixed(docs.filter("false"), labels, shares).count() == 0
