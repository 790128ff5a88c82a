from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from plantilla.llm.prefix_trie import SpillingQueue, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, key string, depth int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every prefix of every conversation written out."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in below if other}
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out.append(
            (
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                sum(len(other) == len(node) + 1 for other in below),
                sum(other not in parents for other in below),
                sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def found(spark, conversations, **options):
    rows = [(c, i, *turn, "k", 9) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c, 1) for c in conversations], "conv_id long, turn int")
    return sorted((tuple(r) for r in prefix_trie(turns, ids, **options).collect()), key=str)


@pytest.mark.parametrize("held", [200_000, 3])
def test_every_prefix_written_out(spark, held):
    draw = random.Random(1)
    # Made-up turns; a third of all conversations are equal, and some have no turns.
    turns = [("user", "a"), ("user", ""), ("", "usera"), ("assistant", "\U0001f600é" * 9)]
    conversations = {i: draw.choices(turns, k=draw.randint(0, 6)) for i in draw.sample(range(-500, 5000), 600)}
    conversations |= {i: turns[:1] * 3 for i in range(10_000, 10_300)}
    assert found(spark, conversations, held=held) == expected(conversations)


def test_very_many_copies_and_a_long_conversation(spark):
    conversations = {i: [("user", "hi")] for i in range(20_000)} | {-1: [("user", "hi")] * 300}
    assert found(spark, conversations) == expected(conversations)


def test_odd_rows(spark):
    # Null turns come first, null roles and texts are empty, repeated rows are repeated turns.
    rows = [(1, 0, "b", "x"), (1, None, None, None), (1, 0, "b", "x"), (None, 0, "b", "x"), (2, 5, "", "")]
    nodes = prefix_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    want = expected({1: [("", ""), ("b", "x"), ("b", "x")], 2: [("", "")]})
    assert sorted((tuple(r) for r in nodes), key=str) == want


def test_no_conversations(spark):
    assert found(spark, {}) == []


def test_spilling_queue_keeps_order():
    draw, queue = random.Random(2), SpillingQueue(held=10)
    messages = [(draw.randint(0, 50), i) for i in range(1000)]
    for message in messages:
        queue.push(message)
    taken = [message for address in range(51) for message in queue.pop_for((address,))]
    assert sorted(taken) == sorted(messages) and [m[0] for m in taken] == sorted(m[0] for m in messages)
