"""Order and order-line facts in exact decimal arithmetic.

Both facts keep the warehouse model's bag semantics: every staged row counts
as often as it occurs, and inner joins drop unmatched rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.calendar import CALENDAR_END, CALENDAR_START, within_calendar
from starmart.functions.keys import surrogate_key
from starmart.plans.dimensions import with_audit_columns

SALES_SUMMARY_COLUMNS = [
    "sk_sales_summary", "dd_order_key", "sk_customer_key", "order_date", "order_status",
    "total_order_qty", "total_discount_value", "total_tax_value", "revenue", "cogs", "gross_profit",
    "profit_margin_percentage",
]

LINEITEM_COLUMNS = [
    "sk_order_lineitem", "dd_order_key", "sk_part_key", "sk_supplier_key", "extended_price",
    "order_qty", "discount_price", "tax_price", "total_price", "order_date", "ship_date",
    "commit_date", "receipt_date", "order_status", "return_flag", "ship_mode",
]


def line_costs_by_order(order_lines: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Per order key, sums over its lines joined to their offer (part and supplier).

    The partial aggregate runs before the shuffle, so each order key leaves
    each task as one row.  The join to offers is on part and supplier; the hot
    offers of a best-selling part are split by adaptive skew handling.
    """
    lines = order_lines.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity",
                               "l_extendedprice", "l_discount", "l_tax")
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    joined = lines.join(
        offers,
        (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")),
    )
    return joined.groupBy("l_orderkey").agg(
        F.sum("l_quantity").alias("s_qty"),
        F.sum(money.discount_amount("l_extendedprice", "l_discount")).alias("s_disc"),
        F.sum(money.tax_amount("l_extendedprice", "l_discount", "l_tax")).alias("s_tax"),
        F.sum(F.col("ps_supplycost") * F.col("l_quantity")).alias("s_cost"),
    )


def order_rollup(order_headers: DataFrame, order_lines: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Order measures grouped by ``(l_orderkey, o_totalprice)``.

    Lines are summed per order first and joined to the headers once: each
    header row repeats its order's sums, so a group of ``c`` header rows with
    the same total carries ``c`` times the line sums, exactly as the line x
    header join of the model would.  Rounding comes after the sum.
    """
    per_order = line_costs_by_order(order_lines, partsupp)
    heads = order_headers.select("o_orderkey", "o_totalprice")
    grouped = (
        heads.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"))
        .groupBy("l_orderkey", "o_totalprice")
        .agg(
            F.sum("s_qty").alias("qty"),
            F.sum("s_disc").alias("disc"),
            F.sum("s_tax").alias("tax"),
            F.sum("s_cost").alias("cost"),
        )
    )
    revenue = F.col("o_totalprice")
    profit = revenue - F.col("cost")
    return grouped.select(
        "l_orderkey",
        money.round_to(F.col("qty"), 0).alias("total_order_qty"),
        money.round_to(F.col("disc"), 2).alias("total_discount_value"),
        money.round_to(F.col("tax"), 2).alias("total_tax_value"),
        revenue.alias("revenue"),
        money.round_to(F.col("cost"), 2).alias("cogs"),
        money.round_to(profit, 2).alias("gross_profit"),
        money.percent(profit, revenue).alias("profit_margin_percentage"),
    )


def sales_summary_rows(order_headers: DataFrame, order_lines: DataFrame, partsupp: DataFrame,
                       customer_dim: DataFrame, start: date | str = CALENDAR_START,
                       end: date | str = CALENDAR_END) -> DataFrame:
    """Order fact without audit columns.

    One row per header row x rollup row of its key x customer dimension row,
    for headers dated inside the calendar.
    """
    rollup = order_rollup(order_headers, order_lines, partsupp)
    heads = within_calendar(
        order_headers.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus"),
        ["o_orderdate"], start, end,
    )
    cust = customer_dim.select("nk_customer_key", "sk_customer_key")
    return (
        heads.join(rollup, F.col("o_orderkey") == F.col("l_orderkey"))
        .join(cust, F.col("o_custkey") == F.col("nk_customer_key"))
        .select(
            surrogate_key("o_orderkey", "o_custkey").alias("sk_sales_summary"),
            F.col("o_orderkey").alias("dd_order_key"),
            "sk_customer_key",
            F.col("o_orderdate").alias("order_date"),
            F.col("o_orderstatus").alias("order_status"),
            "total_order_qty", "total_discount_value", "total_tax_value", "revenue", "cogs",
            "gross_profit", "profit_margin_percentage",
        )
    )


def fct_sales_summary(order_headers: DataFrame, order_lines: DataFrame, partsupp: DataFrame,
                      customer_dim: DataFrame, run_ts: datetime | str,
                      start: date | str = CALENDAR_START, end: date | str = CALENDAR_END) -> DataFrame:
    """Order fact: quantity, discount, tax, revenue, cost of goods, profit and margin."""
    rows = sales_summary_rows(order_headers, order_lines, partsupp, customer_dim, start, end)
    return with_audit_columns(rows, run_ts)


LINE_GROUP_KEYS = [
    "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_shipdate", "l_commitdate",
    "l_receiptdate", "l_returnflag", "l_shipmode", "l_extendedprice", "l_quantity",
]


def collapse_lines(order_lines: DataFrame) -> DataFrame:
    """Group lines on eleven columns and sum their amounts.

    Price and quantity are grouping keys while the amounts are sums, so two
    identical lines give one row with the quantity of one and the amounts of
    both.  Lines are hash-partitioned by order key first; the grouping is on a
    superset of that key, so it and the later header join need no further
    shuffle of the lines.
    """
    price, disc, tax = "l_extendedprice", "l_discount", "l_tax"
    return (
        order_lines.select(*LINE_GROUP_KEYS, disc, tax)
        .repartition("l_orderkey")
        .groupBy(*LINE_GROUP_KEYS)
        .agg(
            money.round_to(F.sum(money.discount_amount(price, disc)), 2).alias("discount_price"),
            money.round_to(F.sum(money.tax_amount(price, disc, tax)), 2).alias("tax_price"),
            money.round_to(F.sum(money.charge(price, disc, tax)), 2).alias("total_price"),
        )
    )


def lineitem_rows(order_headers: DataFrame, order_lines: DataFrame, offers: DataFrame,
                  match: str = "part_supplier", start: date | str = CALENDAR_START,
                  end: date | str = CALENDAR_END) -> DataFrame:
    """Order-line fact without audit columns, plus ``order_year`` for partitioning.

    ``offers`` is ``plans.dimensions.product_offers``.  With
    ``match="part_supplier"`` each collapsed line meets the offer of its own
    part and supplier (one row per line); with ``match="part"`` it meets every
    offer of its part, the fan-out of the original model.
    """
    if match not in ("part", "part_supplier"):
        raise ValueError("match is 'part' or 'part_supplier'")
    lines = within_calendar(order_lines, ["l_shipdate", "l_commitdate", "l_receiptdate"], start, end)
    collapsed = collapse_lines(lines)
    heads = within_calendar(
        order_headers.select("o_orderkey", "o_orderdate", "o_orderstatus"), ["o_orderdate"], start, end
    )
    prod = offers.select("nk_part_key", "ps_suppkey", "sk_part_key", "sk_supplier_key")
    cond = F.col("l_partkey") == F.col("nk_part_key")
    if match == "part_supplier":
        cond = cond & (F.col("l_suppkey") == F.col("ps_suppkey"))
    return (
        collapsed.join(heads, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(prod, cond)
        .select(
            surrogate_key("l_orderkey", "sk_part_key", "l_linenumber").alias("sk_order_lineitem"),
            F.col("l_orderkey").alias("dd_order_key"),
            "sk_part_key", "sk_supplier_key",
            F.col("l_extendedprice").alias("extended_price"),
            F.col("l_quantity").alias("order_qty"),
            "discount_price", "tax_price", "total_price",
            F.col("o_orderdate").alias("order_date"),
            F.col("l_shipdate").alias("ship_date"),
            F.col("l_commitdate").alias("commit_date"),
            F.col("l_receiptdate").alias("receipt_date"),
            F.col("o_orderstatus").alias("order_status"),
            F.col("l_returnflag").alias("return_flag"),
            F.col("l_shipmode").alias("ship_mode"),
        )
    )


def fct_order_lineitem(order_headers: DataFrame, order_lines: DataFrame, offers: DataFrame,
                       run_ts: datetime | str, match: str = "part_supplier",
                       start: date | str = CALENDAR_START, end: date | str = CALENDAR_END) -> DataFrame:
    """Order-line fact with audit columns."""
    return with_audit_columns(lineitem_rows(order_headers, order_lines, offers, match, start, end), run_ts)


def with_order_year(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``order_year``, the partition column of the stored facts."""
    return df.withColumn("order_year", F.year(date_col))
