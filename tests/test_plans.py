"""Plan shape of the main jobs: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from starmart import jobs

LAZY_JOBS = [
    "fct_order_lineitem_by_part", "kpi_profitability", "kpi_sales_performance", "kpi_customer_segments",
    "regional_sales_cube", "weekly_sales_iso", "revenue_yoy", "fct_sales_summary_clean", "top_customers",
    "supplier_share_of_part", "supplier_scorecard", "cohort_retention", "running_revenue_by_customer",
    "approx_distinct_customers", "approx_top_parts", "stratified_order_sample", "part_pair_affinity",
    "stock_cover", "line_header_reconciliation", "customer_state_as_of", "scd2_changes", "fact_drop_report",
    "source_profile", "source_duplicates", "source_orphans", "accepted_values_raw", "demand_forecast",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_fact_scan_is_pruned_and_filtered(spark, sf0001):
    m = jobs.marts_for(spark, sf0001, "2024-12-16T00:00:00Z")
    df = m.fct_order_lineitem
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [b for b in plan.split("\n\n") if "order_lines.parquet" in b]
    assert scans
    for scan in scans:
        schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
        assert "l_comment" not in schema and "l_shipinstruct" not in schema
        assert "GreaterThanOrEqual(l_shipdate,1990-01-01)" in scan


def test_geography_is_broadcast(spark, sf0001):
    m = jobs.marts_for(spark, sf0001, "2024-12-16T00:00:00Z")
    m.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(m.dim_customer)
    finally:
        m.spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
