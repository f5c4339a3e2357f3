"""Hand-worked cases for the facts and planted faults for the checks.

All rows here are made up for the tests: one region, one nation, customer 1,
suppliers 1 and 2 offering part 10 at 40.00 and 45.50, and five orders that
exercise half-cent rounding, duplicate lines, an order without lines, an order
outside the calendar and an unknown customer.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.plans import checks
from starmart.plans.marts import Marts, StagedTables

RUN_TS = "2024-12-16T00:00:00Z"
LOADED = datetime(1995, 3, 20, tzinfo=timezone.utc)


def _schema(spark, sf0001, name):
    return spark.read.parquet(f"{sf0001}/{name}.parquet").schema


@pytest.fixture(scope="module")
def marts(spark, sf0001):
    def s(name):
        return _schema(spark, sf0001, name)

    mk = spark.createDataFrame
    regions = mk([(0, "REGION ZERO", "c")], s("regions"))
    nations = mk([(0, "NATION ZERO", 0, "c")], s("nations"))
    customers = mk([(1, "Customer#1", "addr", 0, "10-000", D("5.00"), "RETAIL", "c")], s("customers"))
    suppliers = mk([(1, "Supplier#1", "a1", 0, "p1", D("1.00"), "c"),
                    (2, "Supplier#2", "a2", 0, "p2", D("2.00"), "c")], s("suppliers"))
    parts = mk([(10, "part ten", "Maker#1", "Brand#11", "SMALL PLATED TIN", 5, "BOX", D("100.00"), "c")], s("parts"))
    partsupp = mk([(10, 1, 100, D("40.00"), "c"), (10, 2, 200, D("45.50"), "c")], s("partsupp"))
    def o(k, c, tp, d):
        return (k, c, "F", D(tp), d, "1-URGENT", "Clerk#1", 0, "c", LOADED)

    headers = mk([
        o(100, 1, "296.45", date(1995, 3, 15)), o(101, 1, "90.00", date(1995, 3, 15)),
        o(102, 1, "10.00", date(1995, 3, 15)), o(103, 1, "50.00", date(2001, 2, 1)),
        o(104, 99, "50.00", date(1995, 3, 15)),
    ], s("order_headers"))

    def ln(k, n, supp, qty, price, disc, tax):
        return (k, 10, supp, n, D(qty), D(price), D(disc), D(tax), "N", "F", date(1995, 3, 20), date(1995, 3, 25),
                date(1995, 3, 22), "NONE", "AIR", "c", LOADED)
    lines = mk([
        ln(100, 1, 1, "2", "200.00", "0.10", "0.05"), ln(100, 2, 2, "1", "100.50", "0.01", "0.08"),
        ln(101, 1, 1, "1", "50.00", "0.10", "0.00"), ln(101, 1, 1, "1", "50.00", "0.10", "0.00"),
        ln(103, 1, 1, "1", "50.00", "0.00", "0.00"), ln(104, 1, 1, "1", "50.00", "0.00", "0.00"),
    ], s("order_lines"))
    staged = StagedTables(regions, nations, customers, suppliers, parts, partsupp, headers, lines)
    return Marts(spark, staged, RUN_TS)


def test_order_fact(marts):
    rows = {r.dd_order_key: r for r in marts.fct_sales_summary.collect()}
    assert set(rows) == {100, 101}
    a, b = rows[100], rows[101]
    assert (a.total_order_qty, a.total_discount_value, a.total_tax_value, a.revenue, a.cogs, a.gross_profit,
            a.profit_margin_percentage) == (D("3"), D("21.01"), D("16.96"), D("296.45"), D("125.50"),
                                            D("170.95"), D("57.67"))
    assert (b.total_order_qty, b.total_discount_value, b.total_tax_value, b.cogs, b.gross_profit,
            b.profit_margin_percentage) == (D("2"), D("10.00"), D("0.00"), D("80.00"), D("10.00"), D("11.11"))
    assert a.sk_customer_key == "c4ca4238a0b923820dcc509a6f75849b"
    assert a.created_at == a.updated_at == datetime(2024, 12, 16, 7, 0)


def test_line_fact_documented_grain(marts):
    got = sorted((r.dd_order_key, r.sk_supplier_key, r.extended_price, r.order_qty, r.discount_price, r.tax_price,
                  r.total_price) for r in marts.fct_order_lineitem.collect())
    s1, s2 = "c4ca4238a0b923820dcc509a6f75849b", "c81e728d9d4c2f636f067f89cc14862c"
    assert got == sorted([
        (100, s1, D("200.00"), D("2.00"), D("20.00"), D("9.00"), D("189.00")),
        (100, s2, D("100.50"), D("1.00"), D("1.01"), D("7.96"), D("107.45")),
        (101, s1, D("50.00"), D("1.00"), D("10.00"), D("0.00"), D("90.00")),
        (104, s1, D("50.00"), D("1.00"), D("0.00"), D("0.00"), D("50.00")),
    ])


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_line_fact_fans_out_per_offer(marts):
    rows = marts.fct_order_lineitem_by_part.collect()
    assert len(rows) == 8
    assert {r.sk_part_key for r in rows} == {_md5("10-1"), _md5("10-2")}
    assert {r.sk_order_lineitem for r in rows if r.dd_order_key == 100} == {
        _md5(f"100-{_md5(f'10-{s}')}-{n}") for s in (1, 2) for n in (1, 2)}


def test_hash_keys(marts):
    assert _md5("1-2") == "98c6f2c2287f4c73cea3d40ae7ec3ff2"
    assert {r.sk_part_key for r in marts.dim_product.collect()} == {_md5("10-1"), _md5("10-2")}
    assert {r.sk_sales_summary for r in marts.fct_sales_summary.collect()} == {_md5("100-1"), _md5("101-1")}


def _report(tables):
    return {(r.check_name, r.table_name, r.column_name): r.failures for r in checks.run_checks(tables).collect()}


def test_clean_marts_pass_every_check(marts):
    rep = _report(marts.all())
    assert len(rep) == 34
    assert all(v == 0 for v in rep.values()), {k: v for k, v in rep.items() if v}


def test_planted_faults_are_caught(spark, marts):
    t = dict(marts.all())
    cust = t["dim_customer"]
    # A null natural key, a repeated row and a null surrogate key; an empty-string name is not a fault.
    t["dim_customer"] = cust.unionByName(cust.withColumn("nk_customer_key", F.lit(None).cast("bigint"))) \
        .unionByName(cust.withColumn("sk_customer_key", F.lit(None).cast("string"))) \
        .unionByName(cust.withColumn("cust_name", F.lit("")))
    li = t["fct_order_lineitem"]
    t["fct_order_lineitem"] = li.unionByName(li.limit(1).withColumns({
        "order_status": F.lit("X"), "ship_mode": F.lit("air"), "discount_price": -F.lit(D("1.00"))})).unionByName(
        li.limit(1).withColumns({"order_status": F.lit(None).cast("string"), "ship_mode": F.lit(None).cast("string")}))
    ss = t["fct_sales_summary"]
    t["fct_sales_summary"] = ss.unionByName(ss.limit(1).withColumns({
        "total_discount_value": -F.col("total_discount_value"),
        "sk_customer_key": F.lit("no-such-customer")})).unionByName(
        ss.limit(1).withColumn("sk_customer_key", F.lit(None).cast("string")))
    rep = _report(t)
    assert rep[("not_null", "dim_customer", "nk_customer_key")] == 1
    assert rep[("not_null", "dim_customer", "sk_customer_key")] == 1
    assert rep[("unique", "dim_customer", "sk_customer_key")] == 1
    assert rep[("primary_key", "dim_customer", "sk_customer_key")] == 2
    assert rep[("foreign_key", "fct_sales_summary", "sk_customer_key")] == 1
    assert rep[("accepted_values", "fct_order_lineitem", "order_status")] == 1
    assert rep[("accepted_values", "fct_order_lineitem", "ship_mode")] == 1
    assert rep[("accepted_values", "fct_order_lineitem", "return_flag")] == 0
    assert rep[("negative_discount", "facts", "discount")] == 2
    constraints = checks.validated_constraints(checks.run_checks(t))
    assert ("dim_customer", "sk_customer_key") not in {(r.table_name, r.column_name) for r in constraints.collect()
                                                       if r.constraint_type == "unique"}
