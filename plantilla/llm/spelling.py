"""Spelling variants: words one letter apart, found through pairs of trie nodes.

Every prefix of a word is a node of a trie, every suffix a node of the trie of reversed words.  A
word is the pair of nodes (before, after) at each of its positions.  Leaving out the letter at a
position gives the pair (node before it, node behind it).  Two words with the same pair of the
second kind differ in that letter only; one with a pair of the second kind that another has of the
first kind is longer by that letter.  So an equi-join on pairs of integers finds all neighbours, and
no key has more words than there are letters.

A node's number is a 64-bit hash of the letters on the way to it.  Tasks can number nodes without a
shared dictionary, and a run of a million letters costs a million numbers, not their prefixes.
Should two nodes share a number, comparing the words themselves removes what that adds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.llm.shingles import mix
from plantilla.llm.tables import stored

# A word in UTF-8 after A-Z became a-z: letters a-z and the characters U+00C0 to U+00FF.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
# Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 300_000
# Letters whose node pairs a task computes at a time.
HELD_LETTERS = 200_000
WHOLE, GAP, REPEAT = 0, 1, 2
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)`` of all words in ``text``, A-Z as a-z, with enough characters and occurrences.

    Words are maximal runs of the letters A-Z and a-z and the characters U+00C0 to U+00FF.  A null
    text has none; repeated rows count repeatedly.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def flushed() -> pd.DataFrame:
            words = [(word.decode(), n) for word, n in held.items()]
            return pd.DataFrame([one for one in words if len(one[0]) >= least_chars], columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(WORD.findall((text or "").encode().lower()))
                if len(held) > HELD_WORDS:
                    yield flushed()
                    held.clear()
        yield flushed()

    # Null texts are passed over above: a filter would compute a derived text column twice.
    words = docs.select("text").mapInPandas(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def groups(words: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The words in groups of ``HELD_LETTERS`` letters at most, or of one longer word."""
    ends = words["word"].str.len().cumsum().to_numpy()
    start = 0
    while start < len(words):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + HELD_LETTERS, "right")))
        yield words.iloc[start:end]
        start = end


def node_pairs(words: DataFrame) -> DataFrame:
    """The node pairs of every word: ``id``, ``before``, ``after``, ``at`` and ``kind``.

    ``kind`` is ``WHOLE`` for the pair at a position, ``GAP`` if the letter there is left out, and
    ``REPEAT`` for such a gap behind the same letter, which leaves the same word as the gap before.
    """

    def numbered(group: pd.DataFrame) -> pd.DataFrame:
        """All words at once: running sums over their letters, less the sum before each word."""
        sizes = group["word"].str.len().to_numpy(np.int64)
        letters = np.frombuffer("".join(group["word"]).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(letters)) - starts[word]
        powers = np.cumprod(np.full(sizes.max() + 1, _BASE))
        values = mix(letters.astype(np.uint64) + np.uint64(1))
        ahead, back = np.zeros(len(letters) + 1, np.uint64), np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(values * powers[at], out=ahead[1:])
        np.cumsum(values * powers[sizes[word] - 1 - at], out=back[1:])
        # A word has one more position than letters.
        place_word = np.repeat(np.arange(len(sizes)), sizes + 1)
        place = np.arange(len(place_word)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
        begin, end = starts[place_word], (starts + sizes)[place_word]
        before, after = ahead[begin + place] - ahead[begin], back[end] - back[begin + place]
        gap = np.flatnonzero(place < sizes[place_word])
        repeat = np.zeros(len(letters), bool)
        repeat[1:] = (letters[1:] == letters[:-1]) & (at[1:] > 0)
        return pd.DataFrame(
            {
                "id": group["id"].to_numpy()[np.concatenate([place_word, word])],
                "before": np.concatenate([before, before[gap]]).view(np.int64),
                "after": np.concatenate([after, after[gap + 1]]).view(np.int64),
                "at": np.concatenate([place, at]).astype(np.int32),
                "kind": np.concatenate([np.full(len(place), WHOLE), np.where(repeat, REPEAT, GAP)]).astype(np.int8),
            }
        )

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(numbered, groups(batch))

    return words.select("id", "word").mapInPandas(pairs, "id long, before long, after long, at int, kind byte")


def neighbours(words: DataFrame) -> DataFrame:
    """``(id, other)`` for all words ``(id, word)`` one inserted, deleted or replaced character apart, both ways."""
    pairs = stored(node_pairs(words), "node_pairs")
    gaps = pairs.filter(F.col("kind") != WHOLE).drop("kind")
    longer, shorter = pairs.filter(F.col("kind") == GAP), pairs.filter(F.col("kind") == WHOLE)
    key = ["before", "after", "at"]
    replaced = gaps.join(gaps.withColumnRenamed("id", "other"), key).filter("id < other").withColumn("skip", F.lit(2))
    deleted = longer.drop("kind").join(shorter.drop("kind").withColumnRenamed("id", "other"), key).withColumn("skip", F.lit(1))
    met = replaced.unionByName(deleted).select("id", "other", "at", "skip")
    met = met.join(words.select("id", "word"), "id")
    met = met.join(words.select(F.col("id").alias("other"), F.col("word").alias("other_word")), "other")

    def part(word: str, start: Column | int, size: Column | None = None) -> Column:
        return F.substr(word, F.lit(start) if isinstance(start, int) else start, size)

    same = (part("word", 1, F.col("at")) == part("other_word", 1, F.col("at"))) & (
        part("word", F.col("at") + 2) == part("other_word", F.col("at") + F.col("skip"))
    )
    links = met.filter(same).select("id", "other")
    return links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))


def roots(forms: DataFrame) -> DataFrame:
    """``(id, root)`` for links ``(id, form)``: the last word on the way from form to form, which has no loops."""
    found = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if found.filter("next is not null").isEmpty():
            return found.drop("next")
        found = found.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Groups words with the far more frequent word that they seem to be a misspelling of.

    ``words`` has ``word`` (distinct, null rows are ignored) and ``n``, its number of occurrences.
    Two words are near if they differ by one inserted, deleted or replaced character.  Returns for each
    word ``n``; ``n_near``, how many words are near; ``form``, the near word with the largest ``n`` (of
    equal ones the first in code-point order) if that is at least ``ratio`` times its own, else null;
    ``form_n``, the form's ``n``; and ``root``, where following forms ends, the word itself without one.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants, or forms could go in circles")
    words = words.filter("word is not null").select("word", F.col("n").cast("long").alias("n"))
    words = stored(words.withColumn("id", F.monotonically_increasing_id()), "words")
    other = words.select(F.col("id").alias("other"), F.struct((-F.col("n")).alias("n"), "word", F.col("id").alias("id")).alias("near"))
    best = neighbours(words).join(other, "other").groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    out = words.join(best, "id", "left").withColumn("form_n", -F.col("near.n"))
    out = stored(out.withColumn("near", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("near"))), "forms")
    last = roots(out.filter("near is not null").select("id", F.col("near.id").alias("form")))
    last = last.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return out.join(last, "id", "left").select(
        "word",
        F.col("near.word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("near").isNotNull(), F.col("form_n")).alias("form_n"),
    )
