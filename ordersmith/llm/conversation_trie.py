"""Prefix trie of conversations: which openings conversations share, and what storing them once would save.

Conversations become sequences of encoded turns, are sorted by sequence and cut into range shards.  Each shard builds
a ternary search tree over its own turn numbers, inserting the median sequence first so that the tree is balanced, and
one pass from the last node to the first adds up members, children, leaves and savings.

Only nodes on the last path of the shard before, or on the first path of the shard after, can lie in several shards.
Their sums are made so that they add up: a node's length is taken off once, in the first shard that holds it, and
a childless node is a leaf in the last.  So boundary nodes are merged by one aggregation, whatever their depth.

A turn is its role and text, known by two 64-bit hashes.  Turns are ordered by ``turn`` (null first), role and text;
repeated rows are repeated turns.  Null roles and texts are empty, and rows without a ``conv_id`` belong to no
conversation.  Other columns are ignored.  One conversation is one row, so it must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import materialize

#: Conversations take the first turns of the one at the start of their block of ids, fewer than ``MAX_HEAD``.
BLOCK = 100
MAX_HEAD = 6
#: Turns in a range shard, about.
SHARD_TURNS = 200_000

NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>")


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, path, lengths)``: each conversation's turns in order, two hashes each, and their text lengths."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.expr("flatten(transform(turns, t -> array(xxhash64(t.role, t.text), xxhash64(t.text, 1, t.role))))").alias("path"),
        F.expr("transform(turns, t -> cast(length(t.text) AS bigint))").alias("lengths"))


def share_openings(convs: DataFrame, block: int = BLOCK, max_head: int = MAX_HEAD) -> DataFrame:
    """``convs`` with their first turns replaced by those of their block's first conversation, some none, some five."""
    base = F.col("conv_id") - F.col("conv_id") % block
    heads = convs.where(F.col("conv_id") == base).select(
        F.col("conv_id").alias("__base"), F.slice("path", 1, 2 * (max_head - 1)).alias("__path"),
        F.slice("lengths", 1, max_head - 1).alias("__lengths"))
    n = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % max_head).cast("int")

    def joined(column: str, width: int):
        head = F.coalesce(F.slice(F.col(f"__{column}"), F.lit(1), n * width), F.array().cast("array<bigint>"))
        return F.concat(head, F.slice(F.col(column), n * width + 1, F.greatest(F.size(column), F.lit(1)))).alias(column)
    return convs.withColumn("__base", base).join(heads, "__base", "left").select(
        "conv_id", joined("path", 2), joined("lengths", 1))


def range_shards(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """``convs`` in shards by path, each with two more rows: the last path before it and the first path after it."""
    convs = materialize(convs, "conversation_paths")
    n = (convs.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0) // shard_turns + 1
    sharded = materialize(convs.repartitionByRange(n, "path", "conv_id").withColumn("shard", F.spark_partition_id()),
                          "conversation_shards")
    edges = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")  # one row a shard
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    sides = edges.select("shard", F.explode(F.create_map(F.lit("before"), "before", F.lit("after"), "after"))
                         .alias("side", "path")).where("path IS NOT NULL")
    return sharded.unionByName(sides, allowMissingColumns=True)


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    while spans:
        lo, hi = spans.pop()
        if lo < hi:
            middle = (lo + hi) // 2
            yield middle
            spans += [(lo, middle), (middle + 1, hi)]


class TernaryTree:
    """A trie whose children hang in binary search trees; node 0 is the empty sequence."""

    def __init__(self):
        self.turn, self.lower, self.higher, self.child, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]

    def insert(self, turns: list[int]) -> int:
        """The node at the end of ``turns``, with all nodes on the way."""
        at = 0
        for turn in turns:
            links, place = self.child, at
            while node := links[place]:
                if turn == self.turn[node]:
                    break
                links, place = (self.lower if turn < self.turn[node] else self.higher), node
            else:
                node = links[place] = len(self.turn)
                for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.child, 0), (self.parent, at),
                                      (self.depth, self.depth[at] + 1)):
                    column.append(value)
            at = node
        return at

    def path(self, turns: list[int]) -> list[int]:
        """The nodes that ``turns`` share with the tree, the root first."""
        nodes = [0]
        for turn in turns:
            node = self.child[nodes[-1]]
            while node and self.turn[node] != turn:
                node = (self.lower if turn < self.turn[node] else self.higher)[node]
            if not node:
                break
            nodes.append(node)
        return nodes


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def shard_nodes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard; those that other shards may hold too have a ``key`` and partial sums."""
    numbers: dict[tuple[int, int], int] = {}
    encoded = [[numbers.setdefault(turn, len(numbers)) for turn in zip(path[::2].tolist(), path[1::2].tolist(), strict=True)]
               for path in rows["path"]]
    own = np.flatnonzero(rows["side"].isna())
    tree, ends = TernaryTree(), {}
    length = [0]
    convs, lengths = rows["conv_id"].to_numpy(), rows["lengths"].to_numpy()
    own = own[sorted(range(len(own)), key=lambda i: encoded[own[i]])]
    for i in (own[m] for m in median_order(len(own))):
        size = len(tree.turn)
        node = tree.insert(encoded[i])
        ends.setdefault(node, []).append(int(convs[i]))
        new = len(tree.turn) - size
        length += lengths[i].tolist()[len(encoded[i]) - new:]
    before, after = ([n for i in np.flatnonzero(rows["side"] == side) for n in tree.path(encoded[i])]
                     for side in ("before", "after"))

    n_nodes = len(tree.turn)
    convs_in, children, leaves, saved = ([0] * n_nodes for _ in range(4))
    smallest = [1 << 63] * n_nodes
    seen_before, seen_after = set(before), set(after)
    for node in range(n_nodes - 1, -1, -1):  # children come after their parents
        if node in ends:
            ends[node].sort()
            convs_in[node] += len(ends[node])
            smallest[node] = min(smallest[node], ends[node][0])
        leaves[node] += not tree.child[node] and node not in seen_after
        saved[node] += (convs_in[node] - (node not in seen_before)) * length[node]
        if node:
            up = tree.parent[node]
            convs_in[up] += convs_in[node]
            children[up] += node not in seen_before
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            smallest[up] = min(smallest[up], smallest[node])

    shared: dict[int, bytes] = {}
    turn_bytes = {i: np.array(turn, "<i8").tobytes() for turn, i in numbers.items()}
    for node in sorted(seen_before | seen_after):
        above = shared[tree.parent[node]] if node else b""
        shared[node] = hashlib.sha256(above + turn_bytes.get(tree.turn[node], b"")).digest()
    return pd.DataFrame({
        "key": [shared.get(n) for n in range(n_nodes)],
        "parent_key": [None, *(shared.get(p) for p in tree.parent[1:])],
        "conv_id": smallest, "depth": tree.depth,
        "parent_conv_id": pd.array([None, *(smallest[p] for p in tree.parent[1:])], dtype="Int64"),
        "n_convs": convs_in, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if n in shared else _digest(ends.get(n, [])) for n in range(n_nodes)],
        "ends": [ends.get(n) if n in shared else None for n in range(n_nodes)]})


def stream_digests(ends: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of ``(key, conv_id)``: ids are hashed in order as they pass, however many a key has."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            for key, ids in batch.groupby("key", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if key == current:
                    state.update(b"," + text)
                    continue
                if state:
                    yield pd.DataFrame({"key": [current], "ends_sha256": [state.hexdigest()]})
                current, state = key, hashlib.sha256(text)
        if state:
            yield pd.DataFrame({"key": [current], "ends_sha256": [state.hexdigest()]})
    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInPandas(digest, "key binary, ends_sha256 string")


def prefix_trie(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix trie over ``convs`` (``conv_id, path, lengths``).

    ``conv_id`` is the smallest member; ``saved_tokens`` counts the characters that the subtree stores more than once.
    """
    nodes = materialize(range_shards(convs, shard_turns).groupBy("shard").applyInPandas(shard_nodes, NODE), "trie_nodes")
    partial = nodes.where("key IS NOT NULL")
    digests = stream_digests(partial.select("key", F.explode("ends").alias("conv_id")))
    merged = materialize(partial.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(digests, "key", "left").fillna(_digest([]), ["ends_sha256"]), "boundary_nodes")
    whole = nodes.where("key IS NULL").drop("ends").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("__parent"))
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("__parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of the landed conversations, which take over openings within their block of ids."""
    return prefix_trie(share_openings(conversation_turns(read_table(spark, data_dir, "conversations"))))
