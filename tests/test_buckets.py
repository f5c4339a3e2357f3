"""Merges into bucketed tables: what they rewrite, and what survives a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.latest import latest_headers, latest_lines
from starmart.operators.upsert import upsert
from starmart.plans.raw_quality import duplicates, profile
from starmart.sources.buckets import BucketedTable
from starmart.sources.layers import Warehouse
from starmart.sources.raw import Source


def _table(spark, root):
    return BucketedTable(Warehouse(spark, str(root)), "staging", "t", ["k"], buckets=100)


def _rows(spark, keys, version):
    return spark.createDataFrame([(k, version) for k in keys], "k long, v int")


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    table = _table(spark, tmp_path)
    upsert(table, _rows(spark, range(1000), 1), ["k"], ["v"])
    before = table.folders()
    assert len(before) == 100
    assert upsert(table, _rows(spark, [7], 2), ["k"], ["v"], {"day": 2}) == table.touched(_rows(spark, [7], 0))
    after = table.folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.v for r in table.read().collect()} == {k: 2 if k == 7 else 1 for k in range(1000)}
    assert table.progress == {"day": 2}
    assert table.release_all_superseded() == 1 and table.read().count() == 1000


def test_a_stop_before_the_record_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    upsert(table, _rows(spark, range(20), 1), ["k"], ["v"], {"day": 1})

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table.wh, "write_marker", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert(table, _rows(spark, range(20), 2), ["k"], ["v"], {"day": 2})
    monkeypatch.undo()
    again = _table(spark, tmp_path)
    assert {r.v for r in again.read().collect()} == {1} and again.progress == {"day": 1}
    upsert(again, _rows(spark, range(20), 2), ["k"], ["v"], {"day": 2})
    assert sorted(again.read().collect()) == [(k, 2) for k in range(20)]


def test_buckets_can_lose_all_their_rows(spark, tmp_path):
    table = _table(spark, tmp_path)
    upsert(table, _rows(spark, [1, 2], 1), ["k"], ["v"])
    table.replace(table.touched(_rows(spark, [1, 2], 0)), _rows(spark, [1], 1).where("k < 0"))
    assert table.read().columns == ["k", "v"] and table.read().count() == 0
    upsert(table, _rows(spark, [3], 1), ["k"], ["v"])
    assert table.read().collect() == [(3, 1)]


def test_tied_versions_give_the_same_row_in_any_row_order(spark, sf0001):
    """Made-up rows that tie on the ranking columns and differ in others."""
    src = Source(spark, sf0001)
    for table, latest, other in (("order_lines", latest_lines, "l_returnflag"), ("order_headers", latest_headers, "o_clerk")):
        rows = src.table(table)
        twin = rows.withColumns({other: F.lit("~"), f"{other[0]}_comment": F.lit("")})
        got = [sorted(map(repr, latest(both.repartition(n)).collect()))
               for both, n in ((rows.unionByName(twin), 3), (twin.unionByName(rows), 7))]
        assert got[0] == got[1] and all("'~'" in r for r in got[0])


def test_empty_tables_are_reported_with_zeros(spark):
    empty = spark.createDataFrame([], "k long, text string")
    assert sorted(profile("t", empty).collect()) == [("t", "k", 0, 0, 0), ("t", "text", 0, 0, 0)]
    assert duplicates("t", empty, ("k",)).collect() == [("t", 0, 0, 0, 0)]


def test_the_incremental_fact_stages_only_what_it_needs(spark, sf0001, tmp_path):
    jobs.incremental_sales_summary(spark, sf0001, warehouse_dir=str(tmp_path))
    lines = BucketedTable(Warehouse(spark, str(tmp_path)), "staging", "latest_lines", ["l_orderkey"]).read()
    assert lines.columns == ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                             "l_discount", "l_tax", "l_loaded_at"]
