"""Operators checked against brute-force versions on rows built here."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.latest import latest_by
from starmart.operators.quality import key_failures
from starmart.operators.ranking import count_before, nearest_rank_values
from starmart.operators.running import running_totals


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One group holds about a third of the rows; values repeat a lot; some are null.
        g = "hot" if rnd.random() < 0.34 else f"g{rnd.randrange(12)}"
        v = None if rnd.random() < 0.03 else Decimal(rnd.randrange(0, 400)) / 4
        out.append((i, g, v))
    return out


def test_count_before_equals_window_rank(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v decimal(12,2)")
    for desc in (False, True):
        got = count_before(df, "v", ["g"], descending=desc, partitions=5)
        order = F.col("v").desc() if desc else F.col("v").asc()
        want = df.where(F.col("v").isNotNull()).withColumn(
            "r", F.rank().over(Window.partitionBy("g").orderBy(order)) - 1)
        g = {r.id: r._before for r in got.collect()}
        w = {r.id: r.r for r in want.collect()}
        assert {k: v for k, v in g.items() if v is not None} == w
        assert all(g[r[0]] is None for r in _rows() if r[2] is None)


def test_nearest_rank_values_equal_sorted_lists(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v decimal(12,2)")
    got = {r.g: (r.n, r.p_0, r.p_1) for r in nearest_rank_values(df, "v", [0.5, 0.99], ["g"], partitions=6).collect()}
    import math
    for g in {r[1] for r in rows}:
        vals = sorted(r[2] for r in rows if r[1] == g and r[2] is not None)
        n = len(vals)
        assert got[g] == (n, vals[max(math.ceil(0.5 * n), 1) - 1], vals[max(math.ceil(0.99 * n), 1) - 1])


def test_running_totals_equal_a_plain_cumulative_sum(spark):
    rnd = random.Random(5)
    rows = [(i, "big" if rnd.random() < 0.4 else f"c{rnd.randrange(20)}", rnd.randrange(30), Decimal(rnd.randrange(1, 1000)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, c string, d int, x decimal(12,2)")
    got = {r.k: (r.running_count, r.running_sum) for r in running_totals(df, ["c"], "d", ["k"], "x").collect()}
    acc = {}
    want = {}
    for k, c, d, x in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        n, s = acc.get(c, (0, Decimal(0)))
        acc[c] = (n + 1, s + x)
        want[k] = acc[c]
    assert got == want


def test_latest_by_prefers_greatest_order_and_non_null(spark):
    rows = [(1, "a", None, 5), (1, "b", "X", 5), (1, "c", "X", 4), (2, "d", None, 1), (2, "d", None, 1)]
    df = spark.createDataFrame(rows, "k long, name string, status string, n int")
    got = {r.k: r.name for r in latest_by(df, ["k"], ["n", "status"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_key_failures_group_hashed_keys_as_bytes(spark):
    key = "0123456789abcdef" * 2
    rows = [key, key, key.upper(), "0123456789ABCDEF", "x", "x", "", None, None]
    found = key_failures(spark.createDataFrame([(v,) for v in rows], "k string"), "k")
    assert found.first() == (2, 2)
    assert "unhex" in found._jdf.queryExecution().optimizedPlan().toString()
