"""Order reports on hand-made rows, and ranks of little or no data."""

from datetime import date

from starmart.operators.ranking import nearest_rank_values
from starmart.plans.orders import approx_distinct_customers, customer_churn, order_backlog


def test_backlog_counts_shipped_lines_whatever_the_case(spark):
    heads = spark.createDataFrame([(1, "p", 10, date(2000, 5, 3)), (2, "F", 20, date(2000, 5, 3))],
                                  "o_orderkey long, o_orderstatus string, o_totalprice int, o_orderdate date")
    lines = spark.createDataFrame([(1, "f"), (1, "O"), (2, "F")], "l_orderkey long, l_linestatus string")
    (row,) = order_backlog(heads, lines).collect()
    assert (row.o_orderstatus, row.orders, row.lines, row.lines_shipped) == ("P", 1, 2, 1)


def test_churn_returns_overdue_customers_and_ignores_placeholder_dates(spark):
    days = {1: [date(1900, 1, 1), date(2000, 1, 1), date(2000, 1, 11)], 2: [date(2000, 5, 1), date(2000, 6, 1)], 3: [date(2000, 1, 1)]}
    heads = spark.createDataFrame([(c, d) for c, own in days.items() for d in own], "o_custkey long, o_orderdate date")
    (row,) = customer_churn(heads).collect()
    assert (row.o_custkey, row.orders, row.mean_gap_days) == (1, 2, 10.0)


def test_small_months_are_counted_exactly(spark):
    heads = spark.createDataFrame([(c % n, date(2000, n, 1)) for n in (1, 5, 11) for c in range(200)], "o_custkey long, o_orderdate date")
    assert {r.order_month.month: r.customers for r in approx_distinct_customers(heads).collect()} == {1: 1, 5: 5, 11: 11}


def test_ranks_of_no_rows_and_in_one_partition(spark):
    rows = spark.createDataFrame([("a", k) for k in range(1, 11)], "g string, v int")
    assert nearest_rank_values(rows.limit(0), "v", [0.5], ["g"]).count() == 0
    assert nearest_rank_values(rows, "v", [0.5], ["g"], partitions=1).first().p_0 == 5
