from __future__ import annotations

from pyspark.sql import functions as F

from plantilla.llm.chat_format import CONTROL, conversation_digests, parsed_turns, training_examples

SCHEMA = "conv_id long, turn long, role string, text string, head string, turns int"

# Made-up turns.  Their texts are full of control strings, backslashes and empty strings.
TURNS = [
    (1, 0, "system", "".join(CONTROL)),
    (1, 1, "user", "\\<|im_end|>\\\\ \n <"),
    (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 3, "user", None),
    (1, 4, "assistant", "<|im_\\end|> $1 \\"),
    (2, 5, "user", "only a question <|im_sep|>"),
    (3, 0, None, "no role"),
    (3, None, "to<|im_sep|>ol\n", "x" * 100_000),
    (4, 0, "assistant", ""),
    (None, 0, "assistant", "é"),
    (5, 0, "user", "twice"),
    (5, 0, "user", "twice"),
]


def table(spark):
    return spark.createDataFrame([(*t, "h", 1) for t in TURNS], SCHEMA).repartition(4)


def turns_of(conv: int | None) -> list[tuple[str, str]]:
    rows = [(t is not None, t or 0, role or "", text or "") for c, t, role, text in TURNS if c == conv]
    return [(role, text) for *_, role, text in sorted(rows)]


def test_every_reply_is_trained_once_with_all_turns_before_it(spark):
    trained = F.substr("text", F.col("loss_from"), F.col("loss_chars"))
    rows = training_examples(table(spark)).withColumns({"turns": parsed_turns(F.col("text")), "trained": trained}).collect()
    for conv in {c for c, *_ in TURNS}:
        whole, examples = turns_of(conv), sorted((r for r in rows if r["conv_id"] == conv), key=lambda r: r["last_turn"])
        for r in examples:
            assert [tuple(t) for t in r["turns"]] == whole[: r["last_turn"]]
        replies = [i for i, (role, _) in enumerate(whole, 1) if role == "assistant"]
        assert [r["last_turn"] for r in examples] == sorted({*replies, len(whole)})
        for r in examples:
            assert (r["loss_chars"] > 0) == (r["last_turn"] in replies and whole[r["last_turn"] - 1][1] != "")
    assert rows and {r["trained"] for r in rows if r["conv_id"] == 2} == {""}


def test_digests_are_read_back_from_the_text(spark):
    import hashlib

    found = {r["conv_id"]: r for r in conversation_digests(table(spark)).collect()}
    assert len(found) == len({c for c, *_ in TURNS})
    for conv, r in found.items():
        whole = turns_of(conv)
        loss = "".join(text for role, text in whole if role == "assistant")
        content = "".join(f"{role}\n{text}\n" for role, text in whole)
        assert (r["n_turns"], r["loss_chars"]) == (len(whole), len(loss))
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert r["turns_sha256"] == hashlib.sha256(content.encode()).hexdigest()


def test_empty_table(spark):
    assert conversation_digests(table(spark).filter("false")).count() == 0
