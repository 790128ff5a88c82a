"""BPE encoding and decoding of whole texts with a vocabulary file of the tokenizers library.

No token of these vocabularies spans white space, so a text's ids are its words' ids in order.
Texts are split into words, every distinct word is encoded once, and the ids are put back by
position.  Decoding looks up the piece of every id.

Each task keeps its own table of distinct words: joining one table of all words back to every word
position would shuffle several times the corpus.  Table, tokenizer and pieces go when the task ends,
so nothing of them burdens the jobs that use the same Python worker later.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantilla.llm.tables import read

VOCABULARY = "word_bpe_49k.json"
# A task starts its table anew beyond this many words, which bounds its memory at about 100 MB.
TABLE_WORDS = 500_000
# ASCII marks that may follow a word; the apostrophe is left out, as it can start a token with letters.
MARKS = b"""!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""
# Texts whose ids and pieces a task holds at a time.
ROWS = 200


def tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


def pieces(made: Tokenizer) -> np.ndarray:
    """The piece of every id, added tokens included."""
    ids = made.get_vocab(with_added_tokens=True)
    found = np.full(max(ids.values()) + 1, "", object)
    found[list(ids.values())] = list(ids)
    return found


def load(path: str) -> str:
    """The definition in a ``tokenizer.json`` file, which tasks get sent instead of the path.

    Its words must end at white space: the splitting below relies on it.
    """
    definition = Path(path).read_text(encoding="utf-8")
    if json.loads(definition)["model"].get("end_of_word_suffix") is None:
        raise ValueError(f"{path}: only vocabularies with an end-of-word suffix can be encoded word by word")
    return definition


class WordTable:
    """The ids of every distinct word so far, as 32-bit integers in bytes."""

    def __init__(self, made: Tokenizer) -> None:
        self.tokenizer = made
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        raw = text.encode("utf-8", "replace")
        # Case makes no difference but to added tokens, which all start with this character.
        # Splitting bytes takes ASCII white space only; any other stays in the word for the library.
        words = (raw if b"<" in raw else raw.lower()).split()
        if len(self.ids) > TABLE_WORDS:
            self.ids.clear()
        for word in set(words).difference(self.ids):
            self.ids[word] = self.of_word(word)
        return np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32)

    def of_word(self, word: bytes) -> bytes:
        """Ids of a new word.  Letters and the marks after them never share a token, so each is looked up alone."""
        letters = word.rstrip(MARKS)
        if letters.isalpha() and letters.islower():
            found = self.ids.get(letters)
            if found is None:
                # Plain letters need no normalising or splitting.
                found = self.ids[letters] = packed([token.id for token in self.model.tokenize(letters.decode())])
            return found if len(letters) == len(word) else found + self.of_marks(word[len(letters) :])
        return self.of_marks(word)

    def of_marks(self, word: bytes) -> bytes:
        if word not in self.ids:
            self.ids[word] = packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return self.ids[word]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"={len(ids)}i", *ids)


def decode(ids: np.ndarray, piece: np.ndarray) -> str:
    """The pieces of the ids joined by blanks, which is how the library decodes without a decoder."""
    return " ".join(piece[ids].tolist())


def tokenised(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``.

    The digests are those of the decimal ids joined by blanks and of the text that the ids decode to.
    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored and repeated rows
    repeated.  A null text counts as empty and has no tokens.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = tokenizer(definition)
        table, piece = WordTable(made), pieces(made)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                ids = [table.encode(text or "") for text in rows["text"].to_pylist()]
                decoded = pa.array([decode(one, piece) for one in ids], pa.string())
                yield pa.record_batch([rows["doc_id"], pa.array(ids, pa.list_(pa.int32())), decoded], ["doc_id", "ids", "decoded"])

    coded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return coded.mapInArrow(code, "doc_id long, ids array<int>, decoded string").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return tokenised(read(spark, base_dir, "documents"), load(path)).drop("ids")
