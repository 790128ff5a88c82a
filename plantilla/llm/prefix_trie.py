"""The trie of all conversation prefixes, with totals for every node's subtree.

Conversations are sorted by the digests of their turns, so the members of a node stand side by side
and every range of them, a shard, holds whole subtrees but for the nodes on its first and its last
conversation's way to the root.

Totals travel by time-forward processing.  The nodes of a shard are sorted by depth, deepest first.
Each one takes what its children sent it from a priority queue, adds its own share and sends the sum
to its parent, which comes later in that order.  Spark sorts the nodes and the queue writes what it
can't hold to files, so memory stays bounded.  Nodes on the shards' edges get the same treatment
afterwards, across all shards.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.tables import stored

# Messages that a queue keeps in memory, at about 300 bytes each.
HELD_MESSAGES = 200_000
# Bytes of conversation ids in one row; more go to further rows.
PIECE = 8192
ROWS = 5000

# A node's own data and what its children outside the edges have sent.  A node may have several rows.
NODE = {
    "shard": "int", "depth": "int", "key": "binary", "parent": "binary", "chars": "long", "edge": "boolean", "piece": "boolean",
    "first_end": "long", "ends": "binary", "conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long",
    "saved": "long", "ends_sha256": "string",
}
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in NODE.items())


class SpillingQueue:
    """A priority queue of tuples that writes sorted files to Spark's spill folder when it gets long."""

    def __init__(self, held: int = HELD_MESSAGES) -> None:
        self.held = held
        self.heap: list[tuple] = []
        self.files: list[tuple] = []
        self.written = 0

    def push(self, message: tuple) -> None:
        heappush(self.heap, message)
        if len(self.heap) > self.held:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            file = tempfile.TemporaryFile(dir=folder or None)
            while self.heap:
                pickle.dump(heappop(self.heap), file)
            file.seek(0)
            self.written += 1
            self.advance(self.written, file)

    def advance(self, number: int, file) -> None:
        try:
            heappush(self.files, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def pop_for(self, address: tuple) -> Iterator[tuple]:
        """Take all messages that begin with ``address``, which must be the smallest there is."""
        n = len(address)
        while self.heap and self.heap[0][:n] == address:
            yield heappop(self.heap)
        while self.files and self.files[0][0][:n] == address:
            message, number, file = heappop(self.files)
            self.advance(number, file)
            yield message


@dataclass
class Open:
    """A node whose members are still being read."""

    depth: int
    key: bytes
    parent: bytes | None
    chars: int
    edge: bool
    first_end: int | None = None
    ends: bytearray = field(default_factory=bytearray)
    pieces: bool = False


def frames(rows: Iterable[dict]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield framed(held)
            held = []
    if held:
        yield framed(held)


def framed(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({name: pd.Series([row.get(name) for row in rows], dtype=object) for name in NODE})


def trie_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one shard from its sorted conversations, without totals."""
    shard = TaskContext.get().partitionId()

    def row(node: Open, piece: bool) -> dict:
        ends = bytes(node.ends) if node.ends else None
        return {
            "shard": shard, "depth": node.depth, "key": node.key, "parent": node.parent, "chars": node.chars, "edge": node.edge,
            "piece": piece, "first_end": node.first_end if ends else None, "ends": ends,
        }

    def closed(node: Open) -> Iterator[dict]:
        if node.pieces and node.ends:
            yield row(node, True)
            node.ends = bytearray()
        yield row(node, False)

    def rows() -> Iterator[dict]:
        way: list[Open] = []
        before: list[bytes] = []
        for batch in batches:
            for conv_id, digests, chars in zip(batch["conv_id"], batch["digests"], batch["chars"], strict=True):
                first = not way
                if first:
                    way.append(Open(0, hashlib.blake2b(digest_size=16).digest(), None, 0, True))
                digests = list(digests)
                shared = 0
                while shared < min(len(digests), len(before)) and digests[shared] == before[shared]:
                    shared += 1
                while len(way) > shared + 1:
                    yield from closed(way.pop())
                for i in range(shared, len(digests)):
                    above = way[-1].key
                    key = hashlib.blake2b(above + digests[i], digest_size=16).digest()
                    way.append(Open(i + 1, key, above, int(chars[i]), first))
                before, last = digests, way[-1]
                if len(last.ends) > PIECE:
                    yield row(last, True)
                    last.pieces, last.ends = True, bytearray()
                if last.ends:
                    last.ends += b","
                else:
                    last.first_end = conv_id
                last.ends += str(conv_id).encode()
        while way:
            way[-1].edge = True
            yield from closed(way.pop())

    yield from frames(rows())


def with_totals(across: bool, held: int = HELD_MESSAGES) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Totals of nodes sorted by depth, deepest first, and key.

    Within a shard, edge nodes only collect what their other children send; ``across`` shards, what
    was collected for them is added up and they are finished too.
    """

    def finished(rows: Iterator[tuple], queue: SpillingQueue) -> Iterator[dict]:
        for (depth, key), same in groupby(rows, lambda r: (r.depth, r.key)):
            least, convs, children, leaves, saved = [], 0, 0, 0, 0
            for *_, conv_id, n, below, less in queue.pop_for((-depth, key)):
                least.append(conv_id)
                convs, children, leaves, saved = convs + n, children + 1, leaves + below, saved + less
            digest, head = None, None
            for r in same:
                head = head or r
                if head.edge and not across:
                    # Ids that end here may go on in the next shard, so they are passed on as they are.
                    out = {name: getattr(r, name) for name in NODE}
                    if r is head:
                        out |= {"conv_id": min(least, default=None), "n_convs": convs, "n_children": children}
                        out |= {"n_leaves": leaves, "saved": saved}
                    yield out
                    continue
                if r.n_convs:
                    least.append(r.conv_id)
                    convs, children = convs + r.n_convs, children + r.n_children
                    leaves, saved = leaves + r.n_leaves, saved + r.saved
                if r.ends:
                    least.append(r.first_end)
                    convs += r.ends.count(b",") + 1
                    if digest:
                        digest.update(b",")
                    digest = digest or hashlib.sha256()
                    digest.update(r.ends)
            if head.edge and not across:
                continue
            leaves, saved = leaves or 1, saved + (convs - 1) * head.chars
            yield {
                "shard": None if across else head.shard, "depth": depth, "key": key, "parent": head.parent, "edge": head.edge,
                "conv_id": min(least), "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved": saved,
                "ends_sha256": (digest or hashlib.sha256()).hexdigest(),
            }
            if head.parent is not None:
                queue.push((1 - depth, head.parent, key, min(least), convs, leaves, saved))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from batch.astype(object).where(batch.notna(), None).itertuples(index=False)

    return lambda batches: frames(finished(rows(batches), SpillingQueue(held)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, held: int = HELD_MESSAGES) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``; ``conversations`` names with
    ``conv_id`` those that may have no turns.  The members of a node are the conversations that begin
    with its turns.  Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the same of the
    node above, null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (characters that need not be processed
    again if every node of the subtree is processed once) and ``ends_sha256``, a digest of the ids of
    the members that end there, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by a digest of role and text, which are
    empty if null.  Repeated rows are repeated turns.  Rows with a null ``conv_id`` are ignored.  Without
    conversations there are no nodes.  The digests of one conversation, 16 bytes a turn, must fit a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("chars"))
    spoken = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn"))
        spoken = spoken.unionByName(silent)
    ways = spoken.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ways = stored(ways.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars")), "conversations")

    # Copies of one conversation are told apart by their ids, so they spread over shards as well.
    shards = ways.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    deepest_first = [F.desc("depth"), "key", "piece", "first_end"]
    nodes = shards.mapInPandas(trie_nodes, SCHEMA).sortWithinPartitions(*deepest_first)
    nodes = stored(nodes.mapInPandas(with_totals(False, held), SCHEMA), "nodes")
    inner, edges = nodes.filter("not edge"), nodes.filter("edge")
    # Two ways to the root for each shard, and the ids of conversations that end on them.
    top = edges.repartition(1).sortWithinPartitions(F.desc("depth"), "key", "first_end")
    top = stored(top.mapInPandas(with_totals(True, held), SCHEMA), "edges")

    # A node's children are in its own shard, or it is on an edge and known in each of its shards.
    known = edges.select("shard", "key").distinct().join(top.select("key", "conv_id"), "key")
    above = inner.select("shard", "key", "conv_id").unionByName(known.select("shard", "key", "conv_id"))
    above = above.unionByName(top.select(F.lit(-1).alias("shard"), "key", "conv_id"))
    above = above.toDF("shard", "parent", "parent_conv_id")
    found = inner.unionByName(top.withColumn("shard", F.lit(-1))).join(above, ["shard", "parent"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
