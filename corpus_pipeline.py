"""From raw documents to training tokens, in five stages.

Every stage takes the documents that the one before it kept and returns those that it keeps, with
their columns unchanged.  The last one returns token ids instead.  ``run`` writes each result to
the session's shared folder before the next stage starts, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from plantilla.llm.tables import read, stored

# A document goes if no language is likelier than this many times a blind guess among those known.
LEAST_OVER_CHANCE = 4 / 3


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a letter and those that look like no known language.

    The languages are learned from the labelled texts among ``docs``; without any, all documents stay.
    With a single one there is nothing to compare it to, and every text with a letter stays.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    known = len(model.languages)
    # A lower temperature, fitted where languages are easy to tell apart, makes certainty of a mere trace.
    model = replace(model, temperature=max(1.0, model.temperature))
    least = LEAST_OVER_CHANCE / known if known > 1 else 0.0
    found = docs.select(F.struct("*").alias("row"), language_id.predicted(F.col("text"), model).alias("found"))
    return found.filter(F.col("found.score") > least).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id."""
    return without(docs, near_dedup.near_duplicates(docs).filter("not kept"))


def mix_by_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Thin out poor texts until they have no more than their share of all tokens."""
    labels = mixing.quality_domains(read(spark, base_dir, "labels"))
    return mixing.mixed(docs, labels, mixing.QUALITY_SHARES, limited=mixing.QUALITY_LIMITED)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.tokenised(docs, bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_by_quality),
    ("bpe", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn over the documents in ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
