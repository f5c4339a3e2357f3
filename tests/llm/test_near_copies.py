"""Near-copy groups against every pair compared by hand, on small made-up texts."""

import random

import numpy as np
import pandas as pd
import pytest

from starmart.llm import near_copies
from starmart.llm.near_copies import _sketch, near_copy_groups
from starmart.llm.shingles import shingle_set, word_hashes


def _groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    rng = random.Random(width)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(6):  # bases, and copies of them with words replaced, dropped, cut off or repeated
        base = rng.choices(vocabulary, k=rng.choice([8, 30, 90, 160]))
        for _ in range(45):
            own = list(base)
            for _ in range(rng.randrange(6)):
                at = rng.randrange(len(own))
                own[at:at + 1] = rng.choice([[rng.choice(vocabulary)], [], [own[at]] * 2])
                own = own or ["w"]
            rows.append((len(rows), " ".join(own[:len(own) - rng.choice([0, 0, 0, len(own) // 8])])))
    rows += [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (905, "one two"), (906, "ONE\ntwo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as rank")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, width, percent).collect()}
    assert got == _groups(rows, width, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, "x y z q")], "doc_id long, text string")
    got = sorted(near_copy_groups(docs, 3, 90).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in got] == [(3, 3), (3, 3), (4, 4), (None, 3)]
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_texts_without_an_id_part_no_group(spark):
    base = [f"w{k}" for k in range(60)]
    near = [" ".join([*base[:k], "x", *base[k + 1:]]) for k in range(2, 58)]
    rows = [(k, t) for k, t in enumerate(near)]
    with_center = spark.createDataFrame([*rows, *[(None, " ".join(base))] * 3], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copy_groups(with_center, 3, 85).where("doc_id is not null").collect()}
    assert got == {i: c for i, (_, c) in _groups(rows, 3, 85).items()}


def _led(spark, monkeypatch, texts):
    """How many comparisons with a leader the first round makes."""
    seen, sides = [], near_copies._sides
    monkeypatch.setattr(near_copies, "_sides", lambda pairs, sets: seen.append(pairs.where("led").count()) or sides(pairs, sets))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == _groups(list(enumerate(texts)), 5, 80)
    return sum(seen[:2])


def test_a_quoted_passage_makes_no_crowd(spark, monkeypatch):
    passage = " ".join(f"p{k}" for k in range(40))
    texts = [" ".join(f"t{n}w{k}" for k in range(200)) + " " + passage for n in range(60)]
    assert _led(spark, monkeypatch, texts) == 0


def test_copies_follow_one_leader(spark, monkeypatch):
    rng, base = random.Random(3), [f"w{k}" for k in range(150)]
    texts = [" ".join("new%d" % rng.randrange(10 ** 6) if k in changed else w for k, w in enumerate(base))
             for changed in (rng.sample(range(150), 4) for _ in range(60))]
    assert 0 < _led(spark, monkeypatch, texts) < 2 * len(texts)


def test_copies_are_sketched_once():
    text = " ".join(f"w{k}" for k in range(50))
    one, many = (pd.concat(_sketch(iter([pd.DataFrame({"text": [text] * n})] * n), 3, 90)) for n in (1, 20))
    assert len(one) == len(many) > 0 and set(one["node"]) == set(many["node"])


def test_words_of_any_length_are_one_word():
    long = "q7" * (3 << 19)
    assert len(shingle_set(long + " a b c", 3)) == 2
    for before in ("", "a ", "a " * 400_000, "a" * ((1 << 20) - 1) + " ", "a" * (1 << 20) + " "):
        words = word_hashes(before + long + " end")
        assert len(words) == len(before.split()) + 2
        assert np.array_equal(words[-2:], word_hashes(long + " end"))
    assert len({int(word_hashes(long + x)[0]) for x in ("", "a", "b")}) == 3


def test_long_texts_hash_like_their_parts():
    words = [f"word{k}é" for k in range(400_000)]
    whole = word_hashes("  " + "\n".join(words) + " ")
    assert len(whole) == len(words) == len(set(whole.tolist()))
    assert np.array_equal(whole[-3:], word_hashes(" ".join(words[-3:])))
    assert len(shingle_set("a b a b a b", 2)) == 2
