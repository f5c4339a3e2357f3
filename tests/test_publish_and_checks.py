"""Published tables, refresh comparison, declared checks and the sourcing plan."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.operators.diff import row_changes
from starmart.plans.declared import Check, run_declared
from starmart.plans.purchasing import sourcing_plan
from starmart.sources.catalog import publish
from starmart.sources.layers import Warehouse


def test_published_tables_change_only_when_complete(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    ask = lambda: [r.id for r in spark.newSession().sql("select * from published_test_final.t order by id").collect()]
    wh.write(spark.range(3), "final", "t")
    assert publish(wh, [("final", "t")], prefix="published_test_") == ["published_test_final.t"] and ask() == [0, 1, 2]
    wh.write(spark.range(5), "final", "t")
    assert ask() == [0, 1, 2]
    publish(wh, [("final", "t")], prefix="published_test_")
    assert ask() == [0, 1, 2, 3, 4]
    with pytest.raises(FileNotFoundError):
        publish(wh, [("final", "absent")])


def test_published_facts_answer_sql_and_lose_no_line(spark, sf0001):
    rows = jobs.mart_publish(spark, sf0001).collect()
    other = spark.newSession()
    assert sum(r.lines for r in rows) == other.table("final.fct_order_lineitem").count()
    assert all(r.supplier_region for r in rows)
    assert other.table("staging.customers").count() == spark.read.parquet(f"{sf0001}/customers.parquet").count()


def test_row_changes_equal_set_differences(spark):
    rnd, odd = random.Random(3), [(None, "a"), (None, None), (1, None), (None, "b")]
    pool = odd + [(rnd.randrange(50), rnd.choice("abc")) for _ in range(200)]
    old, new = rnd.choices(pool, k=150), rnd.choices(pool, k=150)
    make = lambda rows: spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "k int, t string, at int")
    assert row_changes(make(old), make(new), ["at"]).first() == (len(set(new) - set(old)), len(set(old) - set(new)))
    assert row_changes(make(old), make(old[::-1] + old), ["at"]).first() == (0, 0)


def test_refresh_impact_shows_the_two_edits(spark, sf0001):
    got = {(r.layer, r.table_name): (r.rows_added, r.rows_removed) for r in jobs.refresh_impact(spark, sf0001).collect()}
    assert len(got) == 17
    base = spark.read.parquet(f"{sf0001}/customers.parquet")
    renamed = base.where("c_custkey = 1001").distinct().count()
    assert got["staging", "customers"] == (1 + renamed, renamed)
    reached = {t for t, n in got.items() if n != (0, 0)}
    assert {("staging", "customers"), ("final", "dim_customer"), ("snapshots", "dim_customer_snapshot")} == reached


def test_declared_checks_keep_the_failing_rows(spark, tmp_path):
    """Made-up tables with planted faults."""
    tables = {
        "t": spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, None, "x"), (None, "b", "z"), (2, "b", None), (3, "c", "X")],
                                   "k int, g string, v string"),
        "p": spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "pg string, pk int"),
    }
    checks = [Check("not_null", "t", ("k", "v")), Check("unique", "t", ("k", "g")), Check("primary_key", "t", ("g", "k")),
              Check("foreign_key", "t", ("g", "k"), "p", ("pg", "pk")), Check("accepted_values", "t", ("v",), values=("x", "y", "z")),
              Check("unique", "p", ("pk",)), Check("accepted_values", "p", ("pk",), values=(1, 2, 3))]
    wh = Warehouse(spark, str(tmp_path))
    got = {(r.check_name, r.table_name, r.column_names): r.failing_rows for r in run_declared(wh, tables.get, checks).collect()}
    assert got == {("not_null", "t", "k,v"): 2, ("unique", "t", "k,g"): 2, ("primary_key", "t", "g,k"): 4,
                   ("foreign_key", "t", "g,k"): 1, ("accepted_values", "t", "v"): 1, ("unique", "p", "pk"): 2,
                   ("accepted_values", "p", "pk"): 0}
    kept = {(r.k, r.g, r.v): sorted(r.failed_checks) for r in wh.read("quarantine", "t").collect()}
    assert kept[3, "c", "X"] == ["accepted_values(v)", "foreign_key(g,k)->p(pg,pk)"]
    # Only failing keys are looked up in the table: one repeated pair and one without a parent, out of five.
    assert [wh.read("failing_keys", f"t_{i}").count() for i in (0, 1)] == [1, 1]
    with pytest.raises(ValueError):
        Check("no_such_check", "t", ("k",))


def test_default_checks_agree_with_plain_counts(spark, sf0001):
    got = {(r.check_name, r.table_name): r.failing_rows for r in jobs.declared_checks(spark, sf0001).collect()
           if r.table_name != "order_headers" or r.check_name == "foreign_key"}
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    repeated = lines.groupBy("l_orderkey", "l_linenumber").count().where("count > 1").agg({"count": "sum"}).first()[0]
    assert got["primary_key", "order_lines"] == repeated
    heads, cust = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("order_headers", "customers"))
    assert got["foreign_key", "order_headers"] == heads.join(cust, heads.o_custkey == cust.c_custkey, "left_anti").count()


def test_sourcing_plan_equals_a_plain_loop(spark):
    """Made-up demand and offers, with ties, unusable offers and parts that no one offers."""
    rnd = random.Random(4)
    lines = [(rnd.randrange(12), Decimal(rnd.randrange(0, 30)), rnd.choice(["2000-12-31", "2000-01-01", "2001-01-01"]))
             for _ in range(80)]
    offers = [(p, s, rnd.choice([0, 5, 40]), rnd.choice([None, Decimal(2), Decimal(3)]))
              for p, s in itertools.product(range(10), range(5))]
    got = sourcing_plan(
        spark.createDataFrame(lines, "l_partkey long, l_quantity decimal(12,2), d string").selectExpr("*", "date(d) l_shipdate"),
        spark.createDataFrame(offers + offers[:7], "ps_partkey long, ps_suppkey long, ps_availqty int, ps_supplycost decimal(12,2)"),
        2000)
    want = set()
    for part in range(12):
        need = sum(q for p, q, d in lines if p == part and d < "2001")
        for cost, supplier, stock in sorted((c, s, n) for p, s, n, c in offers if p == part and n and c is not None):
            if units := min(need, stock):
                want.add((part, supplier, units, cost, units * cost))
                need -= units
        if need:
            want.add((part, None, need, None, None))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
