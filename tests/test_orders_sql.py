"""Order-history analyses against independent DuckDB SQL at the 0.01 sample."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans.sql import sql_text
from tests.compare import assert_same_rows, duck

EXACT_JOBS = [
    "fct_sales_summary_clean", "top_customers", "supplier_on_time", "ship_mode_lead_time",
    "late_shipments", "return_rate_by_type", "supplier_share_of_part", "supplier_scorecard",
    "customer_lifetime_value", "customer_rfm", "cohort_retention", "running_revenue_by_customer",
    "order_size_distribution", "stock_cover", "supplier_cost_variance", "part_profitability_rank",
    "line_header_reconciliation", "part_pair_affinity", "order_backlog", "discount_bands",
    "customer_churn", "supplier_transit_trend",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_exact(spark, sf001, con, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), con, sql_text(name))
