"""Toxicity of whole texts, from a lexicon that also catches misspelled terms.

1. **Lexicon.**  Terms are words that toxic texts use far more often than others, and with many
   different words before them; copies of one toxic text repeat their neighbours too.
2. **Matching.**  The terms form a trie.  Each distinct word of a task runs through it together
   with the automaton of all strings within one edit of that word.
3. **Context.**  A hit counts more the more hits stand within ``WINDOW`` words of it, and less
   within quotation marks, where a text reports abuse rather than commits it.
4. **Score.**  A logistic regression turns a text's hits into a probability.

Lexicon and regression are fitted on at most ``TRAIN_ROWS`` labelled texts of either class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.tables import read, stored

TRAIN_ROWS = 10_000
MAX_TERMS = 2_000
LEAST_CONTEXTS = 4  # different words before a term
LEAST_RATIO = 20.0  # share of toxic texts with a term over the share of others with it
FUZZY_LENGTH = 5  # shorter terms are matched as they are
WINDOW = 10
QUOTED = 0.25  # what a hit within quotation marks counts
QUOTES = '"“”«»„'
KNOWN_WORDS = 500_000  # words a task remembers before it starts anew

FEATURES = ["exact", "misspelled", "terms", "dense", "share"]


@dataclass
class Node:
    term: str | None = None
    next: dict[str, Node] = field(default_factory=dict)


class Lexicon:
    """A trie of terms that finds the closest one within one edit of a word."""

    def __init__(self, terms: list[str]) -> None:
        self.terms = set(terms)
        self.root = Node()
        for term in terms:
            node = self.root
            for char in term:
                node = node.next.setdefault(char, Node())
            node.term = term
        # One edit leaves the first or the second half of a term whole.
        long = [t for t in terms if len(t) >= FUZZY_LENGTH]
        self.heads = {t[: len(t) // 2] for t in long}
        self.tails = {t[len(t) // 2 :] for t in long}
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_sizes = sorted({len(t) for t in self.tails})

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` is or misspells, and the number of edits."""
        if word in self.terms:
            return word, 0
        if not any(word[:n] in self.heads for n in self.head_sizes) and not any(word[-n:] in self.tails for n in self.tail_sizes):
            return None
        # A state holds the places in the word that can be reached, each with its edits so far.
        stack = [(self.root, spread({0: 0}, len(word)))]
        while stack:
            node, state = stack.pop()
            if node.term and len(node.term) >= FUZZY_LENGTH and len(word) in state:
                return node.term, 1
            for char, child in node.next.items():
                if reached := step(state, char, word):
                    stack.append((child, reached))
        return None


def spread(state: dict[int, int], length: int) -> dict[int, int]:
    """Add the places that are reached by skipping one letter of the word."""
    for place, edits in list(state.items()):
        if edits == 0 and place < length:
            state.setdefault(place + 1, 1)
    return state


def step(state: dict[int, int], char: str, word: str) -> dict[int, int]:
    """The automaton's state after ``char``: matched, put in place of a letter, or inserted."""
    after: dict[int, int] = {}
    for place, edits in state.items():
        if place < len(word) and word[place] == char:
            after[place + 1] = min(edits, after.get(place + 1, 1))
        if edits == 0:
            after.setdefault(place, 1)
            if place < len(word):
                after.setdefault(place + 1, 1)
    return spread(after, len(word))


def quoted(words: list[str], at: int) -> bool:
    """Whether a quotation mark opens before the word, or on it, and one closes after it, within the window."""
    before = words[max(0, at - WINDOW) : at]
    opens = sum(w.count(q) for w in before for q in QUOTES) % 2 == 1 or words[at][0] in QUOTES
    closes = any(q in w[1:] for w in words[at : at + WINDOW] for q in QUOTES)
    return opens and closes


def bare(word: str) -> str:
    """The word without marks at its ends."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


class Scorer:
    """Counts the hits of texts, remembering which words are hits."""

    def __init__(self, terms: list[str]) -> None:
        self.lexicon = Lexicon(terms)
        self.known: dict[str, tuple[str, int] | None] = {}

    def features(self, text: str | None) -> tuple[float, ...]:
        words = (text or "").lower().split()
        distinct = set(words)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in distinct.difference(self.known):
            self.known[word] = self.lexicon.find(bare(word))
        hits = {word: hit for word in distinct if (hit := self.known[word])}
        if not hits:
            return (0.0,) * len(FEATURES)
        places = [i for i, word in enumerate(words) if word in hits]
        near = np.searchsorted(places, np.add(places, WINDOW), "right") - np.searchsorted(places, np.subtract(places, WINDOW))
        weight = np.array([QUOTED if quoted(words, i) else 1.0 for i in places])
        edits = np.array([hits[words[i]][1] for i in places])
        return (
            float(np.log1p(weight[edits == 0].sum())),
            float(np.log1p(weight[edits == 1].sum())),
            float(np.log1p(len({hits[words[i]][0] for i, w in zip(places, weight, strict=True) if w == 1}))),
            float(np.log1p((weight * near).max())),
            float(np.log1p(100 * weight.sum() / len(words))),
        )


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of at most ``TRAIN_ROWS`` labelled texts of either class."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null")
    drawn = [labels.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS) for c in (0, 1)]
    return stored(docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "toxic"), "labelled")


def learn_terms(sample: DataFrame) -> list[str]:
    """The words that tell toxic texts from others, strongest first."""
    edges = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
    words = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, edges, ""))
    # Equal texts count once.
    texts = sample.filter("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.select("toxic", F.monotonically_increasing_id().alias("id"), words.alias("words"))
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return []
    used = texts.select("toxic", F.explode(F.array_distinct("words")).alias("word")).filter("length(word) > 2")
    counts = used.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = (F.col("bad") / sizes[1]) / ((F.col("good") + 0.5) / sizes[0])
    marked = counts.filter((F.col("bad") >= LEAST_CONTEXTS) & (ratio >= LEAST_RATIO)).select("word", "bad", ratio.alias("ratio"))
    pairs = F.transform("words", lambda w, i: F.struct(F.when(i > 0, F.get("words", i - 1)).alias("before"), w.alias("word")))
    contexts = texts.filter("toxic = 1").select(F.inline(pairs)).groupBy("word").agg(F.countDistinct("before").alias("contexts"))
    terms = marked.join(contexts.filter(F.col("contexts") >= LEAST_CONTEXTS), "word")
    return [row["word"] for row in terms.orderBy(F.desc(F.col("ratio") * F.col("contexts")), "word").limit(MAX_TERMS).collect()]


def hits(text: Column, terms: list[str]) -> Column:
    """The features of a text's hits."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(terms)
        for texts in batches:
            yield pd.DataFrame([scorer.features(text) for text in texts], columns=FEATURES)

    return count(text)


def fit_weights(rows: pd.DataFrame) -> np.ndarray:
    """Logistic regression with a small squared penalty, by Newton steps; the last weight is the bias."""
    x = np.column_stack([rows[FEATURES], np.ones(len(rows))])
    y, w = rows["toxic"].to_numpy(float), np.zeros(len(FEATURES) + 1)
    penalty = np.diag([1.0] * len(FEATURES) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every row of ``docs``.

    ``docs`` and ``training`` need ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1);
    other columns are ignored.  Rows of ``training`` without a label are ignored, and so are null
    labels.  Null and empty texts have no hits and get the score of such texts.  Without labels of
    both classes nothing can be learned, and every score is 0.
    """
    sample = labelled_sample(training.select("doc_id", "text"), labels)
    terms = learn_terms(sample)
    if not terms:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    weights = fit_weights(sample.select("toxic", hits(F.col("text"), terms).alias("hits")).select("toxic", "hits.*").toPandas())
    found = docs.select("doc_id", hits(F.col("text"), terms).alias("hits"))
    total = sum((F.col(f"hits.{name}") * float(w) for name, w in zip(FEATURES, weights, strict=False)), F.lit(float(weights[-1])))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, holding out a third of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    labels = read(spark, base_dir, "labels").filter(~held_out)
    scored = toxicity(docs, docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
