"""Restated months against facts rebuilt per cut-off, and facts against their source."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.latest import latest_headers, latest_lines
from starmart.plans import dimensions, facts
from starmart.sources.raw import Source


def test_restated_months_equal_facts_rebuilt_per_cut_off(spark, sf0001):
    src = Source(spark, sf0001)
    got = jobs.revenue_restatement(spark, sf0001).collect()
    cuts = sorted({r.as_of for r in got})
    customers = dimensions.customer_rows(src.customers.distinct(), src.nations, src.regions)
    for cut in (cuts[3], cuts[len(cuts) // 2], cuts[-1]):
        before = lambda df, c: df.where(F.col(c) < F.lit(f"{cut} 00:00:00+00:00").cast("timestamp"))
        fact = facts.sales_summary_rows(latest_headers(before(src.order_headers, "o_loaded_at")),
                                        latest_lines(before(src.order_lines, "l_loaded_at")), src.partsupp.distinct(), customers)
        want = {r.m: (r.n, r.revenue, r.profit) for r in fact.groupBy(F.trunc("order_date", "month").alias("m")).agg(
            F.count("*").alias("n"), F.sum("revenue").alias("revenue"),
            F.coalesce(F.sum("gross_profit"), F.lit(0)).alias("profit")).collect()}
        state = {r.order_month: (r.orders, r.revenue, r.gross_profit)
                 for r in sorted(got, key=lambda r: r.as_of) if r.as_of <= cut}
        assert {m: v for m, v in state.items() if v[0]} == want
    by_month = {}
    for r in sorted(got, key=lambda r: r.as_of):
        assert by_month.get(r.order_month, (0, 0, 0)) != r[2:]
        by_month[r.order_month] = r[2:]


def test_reconciliation_shows_the_fan_out(spark, sf0001):
    rows = jobs.mart_reconciliation(spark, sf0001).collect()
    by = {(r.table_name, r.order_year): r for r in rows}
    years = {r.order_year for r in rows if r.source_orders}
    source = {y: (by["fct_sales_summary", y].source_orders, by["fct_sales_summary", y].source_units) for y in years}
    assert None in years
    assert all((r.source_orders, r.source_units) == source.get(r.order_year, (0, 0)) for r in rows)
    src = Source(spark, sf0001)
    assert sum(n for _, n in source.values()) == latest_lines(src.order_lines).agg(F.sum("l_quantity")).first()[0]
    m = jobs.marts_for(spark, sf0001)
    for name in ("fct_order_lineitem", "fct_order_lineitem_by_part"):
        assert sum(r.mart_units for r in rows if r.table_name == name) == getattr(m, name).agg(F.sum("order_qty")).first()[0]
    assert (sum(r.mart_units for r in rows if r.table_name == "fct_order_lineitem_by_part")
            > 2 * sum(r.mart_units for r in rows if r.table_name == "fct_order_lineitem"))
