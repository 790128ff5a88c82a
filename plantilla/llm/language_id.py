"""Language identification from the characters of whole texts.

A text's features are the TF-IDF weights of its one- to three-letter sequences, hashed into a
fixed number of columns.  A multinomial logistic regression on them is trained with
follow-the-regularised-leader steps, whose absolute and squared penalties leave most weights at
zero.  Its scores are then divided by one temperature, fitted on rows kept back from training, so
that they read as probabilities.

Document frequencies come from every labelled text.  The weights are fitted on the driver, on a
sample of about ``TRAIN_ROWS`` different labelled texts, spread evenly over the languages.  All languages are
learned: where they are many, the sample grows, so that each has about ``LEAST_ROWS`` texts or all it has.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.tables import read

COLUMNS = 1 << 14
TRAIN_ROWS = 4000
LEAST_ROWS = 40
EPOCHS = 3
RATE, SMOOTHING, ABSOLUTE, SQUARED = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"
PREDICTION = "lang_pred string, score double"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The lower-case letter of every code point; 32, a blank, for what is no letter."""
    found = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            found[code] = ord(char.lower()[0])
    return found


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the letter sequences in a text, and how often each occurs.  Words have a blank at both ends."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([np.uint32(32)], letters()[codes], [np.uint32(32)]))
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0)
    hashed, parts = np.zeros(len(codes), np.uint64), []
    for size in (1, 2, 3):
        hashed = hashed[: len(codes) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] + np.uint64(size)
        parts.append((hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(50))
    counts = np.bincount(np.concatenate(parts).astype(np.int64), minlength=COLUMNS)
    columns = np.flatnonzero(counts)
    return columns, counts[columns].astype(float)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of every column
    weights: np.ndarray  # column x language; the last row is the bias
    temperature: float = 1.0

    def inputs(self, columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = (1 + np.log(counts)) * self.rarity[columns]
        return np.append(columns, COLUMNS), np.append(values / np.linalg.norm(values), 1.0)

    def probabilities(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(values @ self.weights[columns] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        columns, counts = features(text)
        if not len(columns) or not self.languages:
            return UNKNOWN, 0.0
        p = self.probabilities(*self.inputs(columns, counts))
        return self.languages[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of those that each column occurs in."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(COLUMNS + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for text in batch["text"]:
                seen[features(text)[0]] += 1
            seen[COLUMNS] += len(batch)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"column": used, "texts": seen[used]})

    rows = texts.select("text").mapInPandas(count, "column long, texts long").groupBy("column").sum("texts").toPandas()
    total = np.zeros(COLUMNS + 1)
    total[rows["column"]] = rows["sum(texts)"]
    return int(total[COLUMNS]), total[:COLUMNS]


def labelled_sample(labelled: DataFrame) -> pd.DataFrame:
    """Features of different texts of every language, as many as there are, up to an even share of the sample."""
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    sizes = {row["lang"]: row["texts"] for row in texts.collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "columns": [], "counts": []})
    share = max(TRAIN_ROWS / len(sizes), LEAST_ROWS)
    rates = [(lang, min(1.0, share / size)) for lang, size in sizes.items()]
    keep = F.broadcast(labelled.sparkSession.createDataFrame(rates, "lang string, keep double"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.join(keep, "lang").filter(place < F.col("keep")).select("lang", "text").distinct()
    drawn = drawn.withColumn("turn", F.xxhash64("text", F.lit("turn")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text) for text in batch["text"]]
            columns = [c.astype(np.uint16).tobytes() for c, _ in found]
            yield batch[["lang", "turn"]].assign(columns=columns, counts=[n.astype(np.float32).tobytes() for _, n in found])

    # As bytes, since lists of numbers would take many times the memory on the driver.
    sample = drawn.mapInPandas(measure, "lang string, turn long, columns binary, counts binary").toPandas()
    # Mixed, but in the same order every time.
    return sample[sample["columns"].map(len) > 0].sort_values(["turn", "lang"])


def fit(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``lang``, learned from ``text``; rows with a null in either are ignored.

    Without labelled texts the model knows no language and predicts ``und`` for every text.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    texts, frequencies = document_frequencies(labelled)
    sample = labelled_sample(labelled)
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, np.log((1 + texts) / (1 + frequencies)) + 1, np.zeros((COLUMNS + 1, len(languages))))
    rows = [
        model.inputs(np.frombuffer(c, np.uint16), np.frombuffer(n, np.float32).astype(float))
        for c, n in zip(sample["columns"], sample["counts"], strict=True)
    ]
    target = np.eye(len(languages))[[languages.index(lang) for lang in sample["lang"]]]
    kept_back = np.arange(len(rows)) % 5 == 4
    train(model, [r for r, k in zip(rows, kept_back, strict=True) if not k], target[~kept_back])
    if kept_back.any():
        scores = np.array([values @ model.weights[columns] for (columns, values), k in zip(rows, kept_back, strict=True) if k])
        right = target[kept_back].astype(bool)
        loss = {t: -np.log(softmax(scores / t)[right] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def train(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray) -> None:
    """Follow the regularised leader: each weight follows from the sum of its gradients so far."""
    pull, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(EPOCHS):
        for (columns, values), wanted in zip(rows, target, strict=True):
            gradient = values[:, None] * (model.probabilities(columns, values) - wanted)
            grown = square[columns] + gradient**2
            pull[columns] += gradient - (np.sqrt(grown) - np.sqrt(square[columns])) / RATE * model.weights[columns]
            square[columns] = grown
            beyond = np.sign(pull[columns]) * np.maximum(np.abs(pull[columns]) - ABSOLUTE, 0)
            model.weights[columns] = -beyond / ((SMOOTHING + np.sqrt(grown)) / RATE + SQUARED)


def predicted(text: Column, model: LanguageModel) -> Column:
    """``(lang_pred, score)``: the likeliest language and its probability.

    A null text or one without letters is ``und`` with score 0.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predicted(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
