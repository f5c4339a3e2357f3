"""Source targets, words taken and training positions of the mix."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import cycling_schedule, mix, mixed_documents


def _share(sizes, weights, epochs=3.0):
    """Targets by resharing the excess again and again, as a person would."""
    full, left = {}, dict(weights)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        target = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if target[s] > epochs * sizes[s]]
        if not over:
            return full | target
        for s in over:
            full[s] = epochs * sizes[s]
            del left[s]


def _docs(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["b", "a", None, "c", "d", "d", "d", "d"]), rng.randrange(0, 400)) for i in range(2000)]
    rows += [(5000, "tiny", 3), (5001, "none", 0), (5001, "none", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, words long"), rows


def test_targets_and_words_taken(spark):
    docs, rows = _docs(spark)
    sizes = defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = _share(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    taken = defaultdict(int)
    got = mix(docs, cycling_schedule(docs), F.col("words")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(expected[r.row.source])
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) == -(-r.taken // max(r.size, 1))
        taken[r.row.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)


def test_positions_follow_the_schedule(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).cast("long").alias("words"))
    schedule = spark.createDataFrame([("s", 0.0, 2.0)], "source string, start_weight double, end_weight double")
    at = sorted(p for r in mix(docs, schedule, F.col("words")).collect() for p in r.positions)
    assert len(at) == 4000
    # The weight grows from nothing, so a quarter of the words is due in the first half.
    assert sum(p < 0.5 for p in at) == pytest.approx(1000, abs=2)


def test_mixed_documents_repeat_and_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x y", 7), (2, "b", "v " * 50, 8), (3, None, None, 9)],
                                 "doc_id long, source string, text string, target long")
    from starmart.llm.common import word_count
    mixed = mix(docs, cycling_schedule(docs), word_count("text"))
    out = mixed_documents(mixed)
    assert out.columns == docs.columns
    assert out.filter("doc_id = 1").count() == 3 and out.filter("doc_id = 3").count() == 0
    assert mixed_documents(mix(docs.limit(0), cycling_schedule(docs), word_count("text"))).count() == 0
