r"""Chat conversations as training examples with one trainable reply each.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Every assistant turn becomes
an example of its own: all turns before it as context, then the reply, of which only the text is
trainable.

Control strings inside a role or text must not read as marks.  A backslash is put behind the
first character of each, and every backslash of the text is doubled.  Dropping one backslash
before any character therefore gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat models read as control marks.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``last_turn``, ``text``, ``loss_from``, ``loss_chars``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``text`` is the formatted conversation up to and with the reply, which is the ``last_turn``-th
    turn.  The trainable part are the ``loss_chars`` characters from position ``loss_from``
    (from 1).  A conversation that doesn't end with a reply gets a last example that holds all of
    it and trains nothing, with ``loss_chars`` 0.

    Turns are ordered by ``turn``, then by role and text; repeated rows are repeated turns.  Null
    roles and texts count as empty.  Rows with a null ``conv_id`` are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text")).alias("turn")
    whole = turns.select("conv_id", turn).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    head = F.transform("turns", lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE)))
    body = F.transform("turns", lambda t: escaped(t["text"]))
    written = whole.select("conv_id", "turns.role", head.alias("head"), body.alias("body"))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("role")),
        lambda i: (F.get("role", i - 1) == "assistant") | (i == F.size("role")),
    )
    cut = written.select("*", F.explode(ends).alias("last_turn"))
    before = F.arrays_zip(
        F.slice("head", F.lit(1), F.col("last_turn") - 1).alias("head"),
        F.slice("body", F.lit(1), F.col("last_turn") - 1).alias("body"),
    )
    before = F.array_join(F.transform(before, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    last = F.col("last_turn") - 1
    reply = F.get("body", last)
    parts = cut.select(
        "conv_id",
        "last_turn",
        F.concat(before, F.get("head", last)).alias("context"),
        reply.alias("reply"),
        (F.get("role", last) == "assistant").alias("trained"),
    )
    return parts.select(
        "conv_id",
        "last_turn",
        F.concat("context", "reply", F.lit(END)).alias("text"),
        (F.length("context") + 1).alias("loss_from"),
        F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_chars"),
    )


def parsed_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, control strings restored."""
    written = F.split(text, F.lit(END.replace("|", r"\|")))
    written = F.slice(written, F.lit(1), F.size(written) - 1)  # nothing follows the last mark

    def turn(one: Column) -> Column:
        parts = F.split(F.substr(one, F.lit(len(START) + 1)), F.lit(MIDDLE.replace("|", r"\|")))
        return F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(written, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its training examples.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed.
    ``loss_sha256`` covers the trainable texts in order.  ``formatted_chars`` counts all examples.
    """
    examples = training_examples(turns)
    trained = unescaped(F.substr("text", F.col("loss_from"), F.col("loss_chars")))
    read_back = examples.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("last_turn", trained.alias("text")))).alias("losses"),
        F.max(F.struct("last_turn", "text"))["text"].alias("whole"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    loss = F.array_join("losses.text", "")
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read_back = read_back.withColumns({"turns": parsed_turns(F.col("whole")), "loss": loss})
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
