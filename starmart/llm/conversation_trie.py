"""The prefix trie of conversations: who shares which opening turns, and what a shared prefix saves.

A conversation is the path of its turns.  Sorted by path, conversations with a
common opening stand next to each other, so the sorted paths are cut into
shards and each task builds the trie of its own shard as a ternary search
tree.  Only nodes on the first and last path of a shard can also lie in
another one.  These few are merged: their counts add up, less what two
neighbouring shards both counted along the prefix that joins them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored, word_count

#: Bytes of a turn in a path: 16 of its digest and 4 of its text's word count.
TURN = 20
NO_END = hashlib.sha256(b"").hexdigest()
_MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("shard int, boundary boolean, key binary, parent_key binary, first binary, last binary, conv_id long, depth long, "
          "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _turn(turn: Column) -> Column:
    """A turn as hexadecimal digits; equal only for equal roles and texts."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    own = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(own, 256), 1, 32), F.lpad(F.hex(word_count(text)), 8, "0"))


class TernaryTree:
    """Sequences of integer codes; node 0 is the root, and a node always follows its parent."""

    def __init__(self):
        self.code, self.low, self.high, self.down, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, codes: list[int]) -> int:
        """Add a sequence and return the node where it ends."""
        node = 0
        for code in codes:
            link, at = self.down, node
            while link[at] and self.code[link[at]] != code:
                at = link[at]
                link = self.low if code < self.code[at] else self.high
            if not link[at]:
                link[at] = len(self.code)
                for column, value in ((self.code, code), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, node)):
                    column.append(value)
            node = link[at]
        return node


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middle of each half, so that a sorted input gives balanced trees."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def _prefix_key(path: bytes, depth: int) -> bytes:
    return hashlib.sha256(path[:depth * TURN]).digest()[:16]


def _members(batches: Iterator[pd.DataFrame]) -> list[list]:
    """Per distinct path of a sorted shard: path, members that end there, the smallest, and the hash of their ids."""
    found: list[list] = []
    for rows in batches:
        for path, ids in zip(rows["path"], rows["ids"]):
            path = bytes(path)
            if not found or found[-1][0] != path:
                found.append([path, 0, int(ids[0]), hashlib.sha256()])
            last = found[-1]
            last[3].update((("," if last[1] else "") + ",".join(map(str, ids))).encode())
            last[1] += len(ids)
    return found


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trie of one shard, a row per node."""
    from pyspark import TaskContext
    ended = _members(batches)
    if not ended:
        return
    known, codes = np.unique(np.frombuffer(b"".join(e[0] for e in ended), f"S{TURN}"), return_inverse=True)
    words = known.view(np.uint8).reshape(-1, TURN)[:, -4:].astype(np.int64) @ (256 ** np.arange(3, -1, -1))
    codes, words = codes.tolist(), words.tolist()
    starts = np.cumsum([0, *(len(e[0]) // TURN for e in ended)]).tolist()
    tree, ends = TernaryTree(), [0] * len(ended)
    for i in medians_first(len(ended)):
        ends[i] = tree.insert(codes[starts[i]:starts[i + 1]])
    n = len(tree.code)
    members, least, hashes = [0] * n, [None] * n, [NO_END] * n
    for node, (_, count, smallest, digest) in zip(ends, ended):
        members[node], least[node], hashes[node] = count, smallest, digest.hexdigest()
    children, leaves, saved, depth = [0] * n, [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        up = tree.parent[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * words[tree.code[node]]
        members[up] += members[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        children[up] += 1
        leaves[up] += leaves[node]
        saved[up] += saved[node]
    leaves[0] = leaves[0] or 1
    for node in range(1, n):
        depth[node] = depth[tree.parent[node]] + 1
    keys: dict[int, bytes] = {0: _prefix_key(b"", 0)}
    for i in (0, -1):
        node = ends[i]
        while node:
            keys[node] = _prefix_key(ended[i][0], depth[node])
            node = tree.parent[node]
    shared = [keys.get(p) for p in tree.parent]
    shared[0] = None
    yield pd.DataFrame({
        "shard": TaskContext.get().partitionId(), "boundary": [i in keys for i in range(n)],
        "key": [keys.get(i) for i in range(n)], "parent_key": shared,
        "first": [ended[0][0]] + [None] * (n - 1), "last": [ended[-1][0]] + [None] * (n - 1),
        "conv_id": least, "depth": depth,
        "parent_conv_id": pd.array([None, *(least[p] for p in tree.parent[1:])], "Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": hashes})


def _counted_twice(gaps: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What neighbouring shards both counted, for each node on the prefix that joins them."""
    for rows in gaps:
        out = []
        for last, first in zip(rows["before"], rows["first"]):
            last, first = bytes(last), bytes(first)
            common = 0
            while common < min(len(last), len(first)) and last[common:common + TURN] == first[common:common + TURN]:
                common += TURN
            saved, ended = 0, len(last) == common  # then the shard before took an inner node for a leaf
            for at in range(common, -1, -TURN):
                saved += int.from_bytes(last[at - 4:at], "big") if at else 0
                out.append((_prefix_key(last, at // TURN), 0, -int(at < common), -int(ended), saved))
        yield pd.DataFrame(out, columns=["key", *_MEASURES])


def conversation_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns",
                      shard_turns: int = 200_000) -> DataFrame:
    """One row per distinct opening of the conversations, from the opening without turns down.

    ``turns`` is an array of structs with ``role`` and ``text``; a null array
    has no turns, and a null role or text is empty.  A conversation is a
    member of every node on its path.  Columns: ``conv_id`` (smallest member),
    ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here down),
    ``saved_tokens`` (words that need no second processing when each node from
    here down is processed once), ``ends_sha256`` (digest of the ids that end
    here, ascending and joined by commas).

    Rows without an id are left out.  A repeated row counts once; an id with
    several different conversations is a member by each.  An empty table has no
    nodes.  Other columns play no part.
    """
    path = F.unhex(F.array_join(F.transform(F.coalesce(F.col(turns), F.array()), _turn), ""))
    # Ids are gathered in blocks of consecutive ones, so many equal conversations never form one long list.
    ended = stored(conversations.where(F.col(key).isNotNull())
                   .select(F.col(key).cast("long").alias("id"), path.alias("path"))
                   .groupBy("path", F.shiftright("id", 12).alias("block"))
                   .agg(F.sort_array(F.collect_set("id")).alias("ids")))
    total = ended.agg(F.sum(F.length("path"))).first()[0] or 0
    nodes = stored(ended.repartitionByRange(total // TURN // shard_turns + 1, "path")
                   .sortWithinPartitions("path", "block").select("path", "ids").mapInPandas(_shard_nodes, _NODES))
    edge = nodes.where("boundary")
    # One row per shard: the last path of the shard before meets its first path.
    gaps = (edge.where("depth = 0").select("first", F.lag("last").over(Window.orderBy("shard")).alias("before"))
            .where("before is not null").mapInPandas(_counted_twice, "key binary, " + ", ".join(f"{m} long" for m in _MEASURES)))
    sums = edge.select("key", *_MEASURES, "parent_key", "conv_id", "depth", F.nullif("ends_sha256", F.lit(NO_END)).alias("ends"))
    merged = (sums.unionByName(gaps, allowMissingColumns=True).groupBy("key")
              .agg(*[F.sum(m).alias(m) for m in _MEASURES], F.max("parent_key").alias("parent_key"),
                   F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                   F.coalesce(F.max("ends"), F.lit(NO_END)).alias("ends_sha256")))
    smallest = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # A shared node may have any number of children: they meet it shard by shard.
    owners = edge.select("shard", F.col("key").alias("parent_key")).join(smallest, "parent_key")
    inner = nodes.where("not boundary")
    columns = ["conv_id", "depth", "parent_conv_id", *_MEASURES, "ends_sha256"]
    return (inner.where("parent_key is null").select(columns)
            .union(inner.where("parent_key is not null").drop("parent_conv_id").join(owners, ["shard", "parent_key"]).select(columns))
            .union(merged.join(smallest, "parent_key", "left").select(columns)))
