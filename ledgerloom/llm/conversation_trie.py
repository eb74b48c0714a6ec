"""The tree of shared beginnings of conversations: which turns many conversations have in common.

A node stands for the first turns of one or more conversations. Texts are replaced at once by a digest of
each turn, and a conversation by its path, the digests of its turns in a row. Paths are sorted over all
tasks, so that conversations that begin alike lie together. Every task peels the tree from the ends of
its paths: the last turn is cut off, conversations that end there join the node that survives, and its
sums pass on to the node above, until the next conversation has the same turns. So nodes are found and
summed up in one pass, with no more than one path in memory, however long or frequent it is.

Nodes on the first and the last path of a task may go on in another one. They are few, a path's turns for
each task, and are peeled once more from the greatest depth up, all together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import count_words
from ledgerloom.plans.workspace import materialize

# A digest of 16 bytes and the turn's number of words in 4.
_STEP = 20
# Children of one node meet their parent in up to this many tasks.
_SHARDS = 32
_ROWS = 10_000
_IDS = 500
_NODE = ("key binary, parent_key binary, depth long, words long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_words long, shards int, ends_sha256 string, ids string")
_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]


@dataclass(slots=True)
class _Node:
    key: bytes
    parent_key: bytes | None
    depth: int
    words: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_words: int = 0
    shards: int = 0
    ids: list[int] = field(default_factory=list)

    def add(self, conv_id: int | None, n_convs: int) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def finish(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved_words += (self.n_convs - 1) * self.words

    def add_child(self, child: _Node) -> None:
        self.add(child.conv_id, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_words += child.saved_words
        self.shards |= 1 << child.key[0] % _SHARDS

    def row(self, ends: str | None = None, ids: str | None = None) -> tuple:
        # The highest of 32 bits is the sign.
        shards = self.shards - (1 << 32) if self.shards >> 31 else self.shards
        return (self.key, self.parent_key, self.depth, self.words, self.conv_id, self.n_convs, self.n_children,
                self.n_leaves, self.saved_words, shards, ends, ids)


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _open_rows(node: _Node) -> Iterator[tuple]:
    """A node that may go on elsewhere; its ids follow in pieces, each under its smallest id."""
    yield node.row()
    for at in range(0, len(node.ids), _IDS):
        part = node.ids[at:at + _IDS]
        yield _Node(node.key, None, -1, 0, part[0]).row(ids=",".join(map(str, part)))


def _peel_paths(frames):
    """Nodes of sorted paths. Those without ``ends_sha256`` are open, and have only what is below them here."""
    path, hashes, stack, n_open, rows = b"", [hashlib.md5()], [], 0, []
    for frame in frames:
        for now, conv_id in zip(frame.path, frame.conv_id):
            begun = bool(stack)
            if not begun:
                stack = [_Node(hashes[0].digest(), None, 0, 0)]
            if now != path:
                depth = 0
                while path[depth:depth + _STEP] == now[depth:depth + _STEP] != b"":
                    depth += _STEP
                while len(stack) > depth // _STEP + 1:
                    node = stack.pop()
                    hashes.pop()
                    if len(stack) < n_open:
                        rows.extend(_open_rows(node))
                    else:
                        node.finish()
                        stack[-1].add_child(node)
                        rows.append(node.row(_digest(node.ids)))
                n_open = min(n_open, len(stack))
                for at in range(depth, len(now), _STEP):
                    step = now[at:at + _STEP]
                    longer = hashes[-1].copy()
                    longer.update(step)
                    hashes.append(longer)
                    stack.append(_Node(longer.digest(), stack[-1].key, len(stack), int.from_bytes(step[16:], "big")))
                path = now
            if not begun:
                n_open = len(stack)
            stack[-1].add(conv_id, 1)
            stack[-1].ids.append(conv_id)
            if len(rows) >= _ROWS:
                yield pd.DataFrame(rows, columns=_COLUMNS)
                rows = []
    yield pd.DataFrame(rows + [row for node in stack for row in _open_rows(node)], columns=_COLUMNS)


def _peel_open(frames):
    """Join the parts of open nodes, then peel them from the greatest depth up."""
    nodes: dict[bytes, _Node] = {}
    for frame in frames:
        for r in frame.itertuples(index=False):
            node = nodes.setdefault(r.key, _Node(r.key, r.parent_key, r.depth, r.words))
            node.add(None if pd.isna(r.conv_id) else int(r.conv_id), r.n_convs)
            node.n_children += r.n_children
            node.n_leaves += r.n_leaves
            node.saved_words += r.saved_words
            node.shards |= r.shards & 0xFFFFFFFF
    for node in sorted(nodes.values(), key=lambda node: -node.depth):
        node.finish()
        if node.parent_key is not None:
            nodes[node.parent_key].add_child(node)
    yield pd.DataFrame([node.row() for node in nodes.values()], columns=_COLUMNS)


def _digest_pieces(frames):
    """The digest of all ids of a key, from pieces sorted by key and smallest id."""
    key, state = None, None
    for frame in frames:
        done = []
        for now, ids in zip(frame.key, frame.ids):
            if now == key:
                state.update(b"," + ids.encode())
            else:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["key", "digest"])
    if key is not None:
        yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "digest"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    step = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(count_words(text)), 8, "0"))
    steps = turns.select(F.col("conv_id").cast("long"), F.struct("turn", F.unhex(step).alias("step")).alias("at"))
    if conversations is not None:
        nothing = F.lit(None).cast(steps.schema["at"].dataType).alias("at")
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long"), nothing))
    in_order = F.transform(F.sort_array(F.collect_list("at")), lambda at: F.hex(at["step"]))
    return steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first,
    and turns with one number by a digest of role and text. Null roles and texts count as empty, rows
    without a ``conv_id`` are passed over, and other columns are ignored. ``conversations`` may name
    further ``conv_id`` values, which count even if they have no turns.

    * ``conv_id``: the smallest member; ``depth``: number of turns; ``parent_conv_id``: null for the root
    * ``n_convs``: conversations that begin so; ``n_children``; ``n_leaves``: childless nodes below, or itself
    * ``saved_words``: words that needn't be read again if shared turns are read once, over the subtree
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending, joined by commas

    No conversations give no rows. A conversation is one row of 20 bytes for each of its turns.
    """
    paths = _paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = materialize(paths.mapInPandas(_peel_paths, _NODE), "conversation-nodes")
    open_nodes = peeled.where("ends_sha256 IS NULL AND depth >= 0").coalesce(1).mapInPandas(_peel_open, _NODE)
    pieces = peeled.where("depth < 0").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = pieces.mapInPandas(_digest_pieces, "key binary, digest string")
    joined = open_nodes.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(_digest([])))).drop("digest")
    nodes = materialize(peeled.where("ends_sha256 IS NOT NULL").unionByName(joined), "conversation-tree")

    parents = nodes.where("n_children > 0").select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.expr(f"filter(sequence(0, {_SHARDS - 1}), i -> shards & shiftleft(1, i) != 0)")).alias("shard"))
    shard = F.conv(F.hex(F.expr("substring(key, 1, 1)")), 16, 10).cast("int") % _SHARDS
    return nodes.withColumn("shard", shard).join(parents, ["parent_key", "shard"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256")
