"""The conversation trie against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string"


def every_prefix(rows):
    """All nodes of a small set of conversations."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv_id, turns, _ in rows:
        if conv_id is None:
            continue
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].add(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].add((conv_id, path))
    below = lambda top: [p for p in members if p[:len(top)] == top]
    children = lambda top: [p for p in members if len(p) == len(top) + 1 and p[:-1] == top]
    cost = lambda p: (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
    return sorted((min(m)[0], len(p), min(members[p[:-1]])[0] if p else None, len(m), len(children(p)),
                   sum(not children(q) for q in below(p)), sum(map(cost, below(p))),
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                  for p, m in members.items())


@pytest.mark.parametrize("shard_turns", [3, 20, 10_000])
def test_equals_plain_walk(spark, shard_turns):
    # Turns made up for the test: few different ones, so that many openings are shared.
    dice = random.Random(7)
    turn = lambda: (dice.choice(["user", "assistant", None]), dice.choice(["a", "a b c", "", None, "long " * 500]))
    rows = [(i, [turn() for _ in range(dice.randrange(6))], "x") for i in range(150)]
    rows += [(i, [("user", "same one"), ("assistant", "b")], None) for i in range(5000, 14000, 90)]
    rows += [(900, None, "x"), (None, [("user", "no id")], "x"), rows[3], (3, [("user", "other")], "x")]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns).collect()
    key = lambda r: (r[1], r[0], *map(str, r[2:]))
    assert sorted(map(tuple, found), key=key) == sorted(every_prefix(rows), key=key)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
