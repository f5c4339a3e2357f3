"""Learned and approximate jobs, checked against held-out accuracy and exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.latest import latest_headers, latest_lines
from starmart.sources.raw import Source


def _auc(df, score):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="late", metricName="areaUnderROC")
    return ev.evaluate(df.withColumn("late", F.col("late").cast("double")))


def test_late_delivery_beats_slack_baseline(spark, sf001):
    pred = jobs.late_delivery_model(spark, sf001)
    src = Source(spark, sf001)
    lines = latest_lines(src.order_lines).select(
        "l_orderkey", "l_linenumber", F.datediff("l_shipdate", "l_commitdate").cast("double").alias("slack"))
    both = pred.join(lines, ["l_orderkey", "l_linenumber"])
    assert both.count() == pred.count() > 0
    assert pred.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert pred.where(F.col("l_orderkey") % 10 != 0).count() == 0
    assert _auc(both, "p_late") >= _auc(both, "slack") - 0.01


def test_approx_distinct_customers_within_bounds(spark, sf001):
    got = {r.order_month: r.customers for r in jobs.approx_distinct_customers(spark, sf001).collect()}
    h = Source(spark, sf001).order_headers.where(F.col("o_orderdate").isNotNull())
    exact = {r.m: r.c for r in h.groupBy(F.trunc("o_orderdate", "month").alias("m")).agg(
        F.count_distinct("o_custkey").alias("c")).collect()}
    assert got.keys() == exact.keys()
    for m, c in exact.items():
        assert got[m] == c if c < 100 else abs(got[m] - c) <= 0.05 * c


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_order_value_quantiles(spark, sf001).collect()
    heads = latest_headers(Source(spark, sf001).order_headers).where(F.col("o_orderdate").isNotNull())
    for r in got:
        vals = sorted(x.o_totalprice for x in heads.where(F.year("o_orderdate") == r.order_year).collect())
        n = len(vals)
        assert r.orders == n
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, est
            assert any((p - 0.01) * n <= pos <= (p + 0.01) * n + 1 for pos in positions)


def test_top_parts_meet_share_bounds(spark, sf001):
    got = {(r.ship_year, r.l_partkey): r.share_est for r in jobs.approx_top_parts(spark, sf001).collect()}
    lines = latest_lines(Source(spark, sf001).order_lines).withColumn("y", F.year("l_shipdate"))
    per = lines.groupBy("y", "l_partkey").count()
    tot = lines.groupBy("y").agg(F.count("*").alias("t"))
    for r in per.join(tot, "y").withColumn("s", F.col("count") / F.col("t")).collect():
        if r.s >= 0.01:
            assert abs(got[(r.y, r.l_partkey)] - r.s) <= 0.0025
        if r.s < 0.005:
            assert (r.y, r.l_partkey) not in got
    assert any(k[1] == 1 for k in got)


def test_stratified_sample_is_reproducible_and_bounded(spark, sf001):
    a = jobs.stratified_order_sample(spark, sf001)
    b = jobs.stratified_order_sample(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("o_orderkey").count().where("count > 1").count() == 0
    heads = latest_headers(Source(spark, sf001).order_headers)
    sizes = {r.o_orderpriority: r["count"] for r in heads.groupBy("o_orderpriority").count().collect()}
    kept = {r.o_orderpriority: r["count"] for r in a.groupBy("o_orderpriority").count().collect()}
    for p, n in sizes.items():
        assert abs(kept.get(p, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_clusters_cover_every_ordering_customer(spark, sf001):
    c = jobs.customer_clusters(spark, sf001)
    heads = latest_headers(Source(spark, sf001).order_headers).where(F.col("o_orderdate").isNotNull())
    assert c.count() == heads.select("o_custkey").distinct().count()
    assert c.select("cluster").distinct().count() == 5


def test_demand_forecast_matches_a_direct_least_squares_fit(spark, sf001):
    import numpy as np
    fc = jobs.demand_forecast(spark, sf001).where(F.col("l_partkey") == 1).orderBy("forecast_month").collect()
    lines = latest_lines(Source(spark, sf001).order_lines)
    monthly = {r.m: float(r.u) for r in lines.where(F.col("l_partkey") == 1).groupBy(
        F.trunc("l_shipdate", "month").alias("m")).agg(F.sum("l_quantity").alias("u")).collect()}
    months = []
    y, m = 2000, 12
    for _ in range(12):
        months.append((y, m))
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    months.reverse()
    ys = [next((v for k, v in monthly.items() if (k.year, k.month) == ym), 0.0) for ym in months]
    slope, intercept = np.polyfit(np.arange(12), ys, 1)
    for h, r in enumerate(fc, start=1):
        assert r.units_forecast == pytest.approx(max(0.0, intercept + slope * (11 + h)), rel=1e-9, abs=1e-9)


def test_demand_forecast_covers_every_part_and_held_out_months(spark, sf001):
    src = Source(spark, sf001)
    fc = jobs.demand_forecast(spark, sf001, start="2000-10-01")
    assert fc.count() == 3 * src.parts.select("p_partkey").distinct().count()
    held_out = latest_lines(src.order_lines).where("l_shipdate between '2000-10-01' and '2000-12-31'")
    sold = float(held_out.agg(F.sum("l_quantity")).first()[0])
    assert fc.agg(F.sum("units_forecast")).first()[0] == pytest.approx(sold, rel=0.35)
