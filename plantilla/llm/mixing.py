"""Mixing a corpus so that its domains reach target shares of all tokens.

Only some documents have a domain label, and a text may be part of one domain and part of
another.  So every document belongs to each domain with a probability, which a classifier learned
from the labelled ones predicts from simple measures of the text.

The rate of a document says how often it should appear in the mixture.  Projected gradient descent
finds rates, none below zero or above a given limit, that bring the expected tokens of every
domain to its target, in the least-squares sense.  A step needs one sum per domain over the corpus;
the rates themselves follow from a document's probabilities and the steps so far, so no state is
kept per document.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.tables import WHITE_SPACE, read, stored, text_or_empty

MEASURES = ["length", "variety", "symbols", "capitals", "word_length", "lines"]
RIDGE = 1e-4  # added to every variance, so that a measure without spread does no harm
STEPS = 30
CLOSE = 1e-4  # largest accepted gap to a target, as a share of all tokens
MISSED = 0.01  # a share this far from the one aimed at is reported in the log


def with_measures(docs: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns, ``tokens`` (words between white space) and the classifier's measures; all 0 without words."""
    text = docs.select(*kept, text_or_empty("text").alias("text"))
    # The words are a column of their own, so that a text is split once for all measures.
    split = text.select("*", F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"))
    counted = split.select(
        *kept,
        F.size("words").cast("long").alias("tokens"),
        F.size(F.array_distinct("words")).cast("double").alias("distinct"),
        F.length("text").cast("double").alias("chars"),
        F.length(F.regexp_replace("text", r"[\p{L}\s]+", "")).cast("double").alias("marks"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("double").alias("upper"),
        F.length(F.replace("text", F.lit("\n"), F.lit(""))).cast("double").alias("unbroken"),
    )

    def share(part: str | Column, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.select(
        *kept,
        "tokens",
        F.log1p("tokens").alias("length"),
        share("distinct", "tokens").alias("variety"),
        share("marks", "chars").alias("symbols"),
        share("upper", "chars").alias("capitals"),
        F.log1p(share("chars", "tokens")).alias("word_length"),
        share(F.col("chars") - F.col("unbroken"), "tokens").alias("lines"),
    )


@dataclass
class Mixture:
    """What turns a document's measures into its rate."""

    domains: list[str]
    log_priors: list[float]
    means: list[np.ndarray]
    covariances: list[np.ndarray]
    most: float = 1.0  # highest rate
    steps: list[list[float]] = field(default_factory=list)
    aims: dict[str, float] = field(default_factory=dict)  # share of the expected tokens aimed at, by domain
    reached: dict[str, float] = field(default_factory=dict)  # and the one that the rates lead to

    def scores(self) -> list[Column]:
        """Each domain's log likelihood, from a normal distribution of the measures within it."""
        scores = []
        for prior, mean, covariance in zip(self.log_priors, self.means, self.covariances, strict=True):
            inverse = np.linalg.inv(covariance)
            off = [F.col(name) - float(m) for name, m in zip(MEASURES, mean, strict=True)]
            terms = [
                off[i] * off[j] * float(inverse[i, j] * (1 if i == j else 2))
                for i in range(len(off))
                for j in range(i, len(off))
            ]
            constant = prior - 0.5 * np.linalg.slogdet(covariance)[1]
            scores.append(F.lit(float(constant)) - 0.5 * reduce(Column.__add__, terms))
        return scores

    def rate(self) -> Column:
        """The rate after the steps so far, from the columns ``p0``, ``p1`` ... of the probabilities."""
        rate = F.lit(1.0)
        for step in self.steps:
            move = reduce(Column.__add__, [F.col(f"p{d}") * move for d, move in enumerate(step)])
            rate = F.least(F.lit(float(self.most)), F.greatest(F.lit(0.0), rate - move))
        return rate


def with_probabilities(measured: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each domain's probability as ``p0``, ``p1`` ..., in the mixture's order of domains."""
    scored = measured.withColumns({f"s{d}": score for d, score in enumerate(mixture.scores())})
    names = [f"s{d}" for d in range(len(mixture.domains))]
    shares = {
        f"p{d}": 1 / reduce(Column.__add__, [F.exp(F.least(F.col(other) - F.col(own), F.lit(700.0))) for other in names])
        for d, own in enumerate(names)
    }
    return scored.withColumns(shares).drop(*names)


def learn_domains(measured: DataFrame, labels: DataFrame, domains: list[str]) -> Mixture:
    """Distribution of the measures in every domain that has labelled documents, over all of these."""
    products = {f"{a}*{b}": F.avg(F.col(a) * F.col(b)) for i, a in enumerate(MEASURES) for b in MEASURES[i:]}
    labelled = measured.join(labels.select("doc_id", "domain").filter(F.col("domain").isin(domains)), "doc_id")
    rows = labelled.groupBy("domain").agg(
        F.count("*").alias("n"), *[F.avg(m).alias(m) for m in MEASURES], *[p.alias(name) for name, p in products.items()]
    )
    found = {row["domain"]: row for row in rows.collect()}
    mixture = Mixture([], [], [], [])
    for domain in filter(found.get, domains):
        row = found[domain]
        mean = np.array([row[m] for m in MEASURES])
        square = np.zeros((len(MEASURES), len(MEASURES)))
        for i, a in enumerate(MEASURES):
            for j, b in enumerate(MEASURES[i:], i):
                square[i, j] = square[j, i] = row[f"{a}*{b}"]
        mixture.domains.append(domain)
        mixture.log_priors.append(math.log(row["n"]))
        mixture.means.append(mean)
        mixture.covariances.append(square - np.outer(mean, mean) + RIDGE * np.eye(len(MEASURES)))
    return mixture


def targets(shares: np.ndarray, limited: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The share of each domain to aim at: a limited one keeps what it has below its share, the others take up the rest."""
    aims = shares / shares.sum()
    aims[limited] = np.minimum(aims, tokens / (tokens.sum() or 1.0))[limited]
    others = aims[~limited].sum()
    if others:
        aims[~limited] *= (1 - aims[limited].sum()) / others
    return aims


def fit_rates(known: DataFrame, mixture: Mixture, shares: dict[str, float], limited: Collection[str] = ()) -> None:
    """Take gradient steps until every domain's expected tokens are close to its target, or stay where they are.

    The mixture is as large as it can be with the domain that is shortest of its share at the
    highest rate.  Where texts are hard to tell apart, no rates may give that size the wanted shares:
    ``mixture.reached`` has the shares that came out, and a warning names those that miss their aim.
    """
    if not mixture.domains:
        return
    totals = [F.sum(F.col("tokens") * F.col(f"p{d}") * F.col("rate")) for d in range(len(mixture.domains))]
    whole = last = None
    for step in range(STEPS + 1):
        now = np.array([x or 0.0 for x in known.withColumn("rate", mixture.rate()).agg(*totals).first()])
        if whole is None:
            whole = now
            only_limited = np.array([d in limited for d in mixture.domains])
            weights = targets(np.array([shares[d] for d in mixture.domains], float), only_limited, whole)
            wanted = mixture.most * weights * min((now[weights > 0] / weights[weights > 0])[now[weights > 0] > 0], default=0.0)
        gap = now - wanted
        near = CLOSE * whole.sum()
        if step == STEPS or np.abs(gap).max() <= near or last is not None and np.abs(now - last).max() <= near / 10:
            break
        last = now
        # A domain's tokens bound how much its total can react to a step, so no step goes too far.
        mixture.steps.append([float(g / w) if w else 0.0 for g, w in zip(gap, whole, strict=True)])
    if now.sum():
        mixture.aims = dict(zip(mixture.domains, weights.tolist(), strict=True))
        mixture.reached = dict(zip(mixture.domains, (now / now.sum()).tolist(), strict=True))
    missed = {d: (aim, mixture.reached[d]) for d, aim in mixture.aims.items() if abs(aim - mixture.reached[d]) > MISSED}
    if missed:
        logging.getLogger(__name__).warning("shares of tokens not reached (wanted, reached): %s", missed)


def copies(rate: Column) -> Column:
    """The rate as a whole number of copies: rounded up for as many ids as its fraction says."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def mixture_rates(
    docs: DataFrame, labels: DataFrame, shares: dict[str, float], most: float = 1.0, limited: Collection[str] = ()
) -> tuple[DataFrame, Mixture]:
    """Rate of every document, and the fitted mixture.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``domain``; other columns are
    ignored.  ``shares`` has the wanted share of tokens by domain.  Labels of other domains, null
    ones and those of unknown documents are ignored, and so are domains without any label.
    ``most`` is the highest rate: 1 repeats no document.  The share of a ``limited`` domain is an upper
    bound: if it has less, no other domain is thinned out to make up for it.  Returns one row per
    input row: ``doc_id``, ``tokens``, ``rate``, ``copies`` and ``domains``, the probability of every domain.
    The mixture's ``aims`` and ``reached`` tell how close the shares came.

    Null and empty texts have no tokens and the rate that their measures, all 0, lead to.  In a
    corpus without tokens or labels every rate is 1.  Repeated rows get the same rate and copies.
    """
    measured = stored(with_measures(docs, "doc_id"), "measures")
    mixture = learn_domains(measured, labels, sorted(shares))
    mixture.most = most
    # Kept, so that the many steps only plan and read a few numbers a document.
    known = stored(with_probabilities(measured, mixture).drop(*MEASURES), "probabilities")
    fit_rates(known, mixture, shares, limited)
    rated = known.withColumn("rate", mixture.rate())
    by_domain = F.create_map(*[x for d, name in enumerate(mixture.domains) for x in (F.lit(name), F.col(f"p{d}"))])
    by_domain = by_domain.cast("map<string,double>")
    return rated.select("doc_id", "tokens", "rate", copies(F.col("rate")).alias("copies"), by_domain.alias("domains")), mixture


def mixed(
    docs: DataFrame, labels: DataFrame, shares: dict[str, float], most: float = 1.0, limited: Collection[str] = ()
) -> DataFrame:
    """The mixture itself: the rows of ``docs`` with all their columns, each as often as its copies say.

    Rows that repeat a ``doc_id`` all get the copies of one of them.
    """
    rates, _ = mixture_rates(docs, labels, shares, most, limited)
    # Stored, so that the planner doesn't work the rates out again to drop documents early.
    used = stored(rates.filter("copies > 0").select(F.col("doc_id").alias("id"), "copies").dropDuplicates(["id"]), "copies")
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(used, F.col("doc_id").eqNullSafe(F.col("id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


# Wanted shares of tokens.  That of poor texts is a limit, so good ones never go for lack of poor ones.
QUALITY_SHARES = {"good": 0.95, "poor": 0.05}
QUALITY_LIMITED = ("poor",)


def quality_domains(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates that bring all documents to the wanted shares of good and poor texts."""
    labels = quality_domains(read(spark, base_dir, "labels"))
    return mixture_rates(read(spark, base_dir, "documents"), labels, QUALITY_SHARES, limited=QUALITY_LIMITED)[0]
