"""Placement on the shard tree: who moves, gapless slots and odd rows."""

import zlib
from collections import Counter, defaultdict

from starmart.llm.sharding import place_documents, shard_tree, with_one_more


def _placed(spark, tree, grown, n=3000):
    docs = spark.range(n).selectExpr("id doc_id", "concat('text ', id) text", "id shard")  # a clashing column
    return place_documents(docs, tree, grown).collect()


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree()
    rows = _placed(spark, tree, with_one_more(tree))
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {24}
    assert 60 < len(moved) < 200  # a 25th of 3000
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) < 2 * min(counts.values())


def test_weight_change_moves_rows_only_across_its_subtree(spark):
    tree = shard_tree()
    heavier = [s._replace(weight=3.0) if s.number == 5 else s for s in tree]
    for r in _placed(spark, tree, heavier):
        assert r.shard == r.grown_shard or r.grown_shard < 12  # shard 5 hangs in the first region
        if r.shard < 12 and r.shard // 4 != 1:  # elsewhere in the region: stay, or enter the changed rack
            assert r.grown_shard == r.shard or r.grown_shard // 4 == 1


def test_slots_sizes_and_checksums(spark):
    text = {1: "é", 2: None, 3: "", 4: "x" * 100_000, None: "null key"}
    docs = spark.createDataFrame([*text.items(), (3, "")], "doc_id long, text string")
    rows = place_documents(docs, shard_tree(), with_one_more(shard_tree())).collect()
    assert len(rows) == 6
    slots = defaultdict(list)
    for r in rows:
        raw = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert place_documents(docs.limit(0), shard_tree(), shard_tree()).count() == 0


def test_slots_have_no_gaps_in_large_shards(spark):
    slots = defaultdict(list)
    for r in _placed(spark, shard_tree(1, 1, 2), shard_tree(1, 1, 2), 20_000):
        slots[r.shard].append(r.slot)
    assert len(slots) == 2 and all(sorted(s) == list(range(len(s))) for s in slots.values())
