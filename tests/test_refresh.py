"""The daily refresh, mart materialization and the constraint metadata."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starmart import jobs
from starmart.sources.history_log import HistoryLog
from starmart.sources.layers import Warehouse
from tests.compare import rows_of_spark

RUN_TS = "2024-12-16T00:00:00Z"


def test_refresh_first_run_and_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    first = {(r.layer, r.table_name): r.row_count for r in jobs.warehouse_refresh(spark, sf001, RUN_TS, root).collect()}
    assert len(first) == 17
    for dim in ("dim_customer", "dim_supplier", "dim_product"):
        assert first[("snapshots", f"{dim}_snapshot")] == first[("final", dim)]
    wh = Warehouse(spark, root)
    before = sorted(rows_of_spark(HistoryLog(wh, "dim_customer_snapshot").read()), key=repr)
    second = {(r.layer, r.table_name): r.row_count for r in jobs.warehouse_refresh(spark, sf001, RUN_TS, root).collect()}
    assert second == first
    assert sorted(rows_of_spark(HistoryLog(wh, "dim_customer_snapshot").read()), key=repr) == before
    report = wh.read("audit", "dq_report")
    assert report.count() == 34
    # Copies in the raw customers make the surrogate key repeat: a true finding, reported not raised.
    assert report.where((F.col("check_name") == "unique") & (F.col("table_name") == "dim_customer")).first().failures > 0


def test_materialize_partitions_facts_by_year(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    counts = jobs.mart_materialize(spark, sf001, RUN_TS, root)
    rows = counts.collect()
    assert {r.table_name for r in rows} == {"dim_customer", "dim_supplier", "dim_product", "dim_date",
                                           "fct_sales_summary", "fct_order_lineitem"}
    assert all(r.order_year is None for r in rows if r.table_name.startswith("dim_"))
    m = jobs.marts_for(spark, sf001, RUN_TS)
    wh = Warehouse(spark, root)
    for fact in ("fct_sales_summary", "fct_order_lineitem"):
        assert sum(r.row_count for r in rows if r.table_name == fact) == getattr(m, fact).count()
        years = {r.order_year for r in rows if r.table_name == fact}
        assert years == {r.y for r in wh.read("final", fact).select(F.year("order_date").alias("y")).distinct().collect()}
        back = sorted(rows_of_spark(wh.read("final", fact, columns=getattr(m, fact).columns)), key=repr)
        assert back == sorted(rows_of_spark(getattr(m, fact)), key=repr)


def test_constraints_recorded_on_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    cons = jobs.dq_constraints(spark, sf001, RUN_TS, root).collect()
    assert cons
    wh = Warehouse(spark, root)
    for r in cons:
        items = wh.properties("final", r.table_name)["constraints"]
        assert {"column": r.column_name, "type": r.constraint_type, "references": r.referenced} in items
    fks = [r for r in cons if r.constraint_type == "foreign_key"]
    assert all(r.referenced and "." in r.referenced for r in fks)
    assert all(r.referenced is None for r in cons if r.constraint_type != "foreign_key")


def test_sql_over_stored_marts(spark, sf0001, tmp_path):
    from starmart import jobs
    root = str(tmp_path / "wh")
    query = """select s.region, count(*) n from fct_sales_summary f join dim_customer s using (sk_customer_key)
               group by 1 order by 1"""
    first = jobs.mart_sql(spark, sf0001, query, warehouse_dir=root).collect()
    # The second call reads what the first one stored, whatever the sources.
    assert first and jobs.mart_sql(spark, "/nowhere", query, warehouse_dir=root).collect() == first
