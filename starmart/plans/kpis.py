"""Business KPIs over the order fact: sales, profitability, fulfillment, segments.

Each KPI is a declarative aggregate over the facts and the customer
dimension; the dimension is reduced to the distinct pairs a KPI needs before
the join, so repeated dimension rows never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money


def _customer_attrs(customer_dim: DataFrame, *cols: str) -> DataFrame:
    return customer_dim.select("sk_customer_key", *cols).distinct()


def profitability(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Revenue, cost of goods, gross profit and margin by customer region and order year.

    The margin is a ratio of sums, never an average of order margins.
    """
    cust = _customer_attrs(customer_dim, "region")
    g = (
        sales.join(cust, "sk_customer_key")
        .groupBy("region", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("cogs").alias("cogs"),
            F.sum("gross_profit").alias("gross_profit"),
        )
    )
    return g.select(
        "region",
        F.col("order_year").cast("int").alias("order_year"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("cogs").cast("decimal(28,2)").alias("cogs"),
        F.col("gross_profit").cast("decimal(28,2)").alias("gross_profit"),
        money.percent(F.col("gross_profit"), F.col("revenue")).alias("margin_pct"),
    )


def sales_performance(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue per day, month and year of order date.

    The three grains are produced from one scan: each fact row is expanded to
    its three periods and aggregated in one pass.
    """
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("order_date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("order_date", "month").alias("period_start")),
        F.struct(F.lit("year").alias("grain"), F.trunc("order_date", "year").alias("period_start")),
    )
    return (
        sales.select(F.explode(periods).alias("p"), "dd_order_key", "total_order_qty", "revenue")
        .groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"))
        .agg(
            F.count_distinct("dd_order_key").alias("orders"),
            F.sum("total_order_qty").cast("decimal(28,0)").alias("units"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


def fulfillment_rate(sales: DataFrame) -> DataFrame:
    """Share of orders per order month whose status is exactly ``F``."""
    return (
        sales.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count_distinct("dd_order_key").alias("orders"),
            F.count_distinct(F.when(F.col("order_status") == "F", F.col("dd_order_key"))).alias("fulfilled"),
        )
        .withColumn("rate", money.ratio(F.col("fulfilled"), F.col("orders")))
    )


def customer_segments(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Customers, orders and revenue per market segment and region.

    Segments are taken as stored (case and spaces count; null is a group).
    Customers are counted from the dimension, with or without orders.
    """
    groups = ["market_segment", "region"]
    members = customer_dim.select("sk_customer_key", "nk_customer_key", *groups).distinct()
    customers = members.groupBy(*groups).agg(F.count_distinct("nk_customer_key").alias("customers"))
    keyed = members.select("sk_customer_key", *groups).distinct()
    orders = (
        sales.select("sk_customer_key", "dd_order_key", "revenue")
        .join(keyed, "sk_customer_key")
        .groupBy(*groups)
        .agg(F.count_distinct("dd_order_key").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumnsRenamed({"market_segment": "o_segment", "region": "o_region"})
    )
    cond = (F.col("market_segment").eqNullSafe(F.col("o_segment"))) & (
        F.col("region").eqNullSafe(F.col("o_region")))
    return customers.join(orders, cond, "left").select(
        "market_segment", "region",
        F.col("customers").cast("bigint").alias("customers"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def revenue_yoy(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier.

    The prior month comes from the calendar's ``prior_year_month_start_date``.
    """
    monthly = sales.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    prior_of = F.broadcast(
        calendar.where(F.col("date_day") == F.col("month_start_date"))
        .select(F.col("date_day").alias("m"), F.col("prior_year_month_start_date").alias("pm"))
    )
    # Months outside the calendar still find their prior month arithmetically.
    with_prior = monthly.join(prior_of, F.col("month_start") == F.col("m"), "left").select(
        "month_start", "revenue",
        F.coalesce(F.col("pm"), F.trunc(F.add_months("month_start", -12), "month")).alias("prior_month"),
    )
    prev = monthly.select(F.col("month_start").alias("p_month"), F.col("revenue").alias("prior_revenue"))
    return with_prior.join(prev, F.col("prior_month") == F.col("p_month"), "left").select(
        "month_start", "revenue", "prior_revenue",
        money.percent(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")).alias("yoy_pct"),
    )


def weekly_sales_iso(sales: DataFrame) -> DataFrame:
    """Revenue and orders per ISO week with the change from the week before."""
    week_start = F.date_trunc("week", "order_date").cast("date")
    weekly = sales.groupBy(week_start.alias("week_start")).agg(
        F.count_distinct("dd_order_key").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    prev = weekly.select(F.col("week_start").alias("p_week"), F.col("revenue").alias("prev_revenue"))
    return weekly.join(prev, F.col("p_week") == F.date_sub("week_start", 7), "left").select(
        "week_start",
        # The ISO year is the year of the week's Thursday.
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "orders", "revenue", "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).cast("decimal(23,2)").alias("wow_change"),
    )


def regional_sales_cube(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Revenue and orders by region, nation and year, with subtotals and a grand total."""
    cust = _customer_attrs(customer_dim, "cust_country", "region")
    g = (
        sales.join(cust, "sk_customer_key")
        .select("region", F.col("cust_country").alias("nation"),
                F.year("order_date").alias("order_year"), "dd_order_key", "revenue")
        .rollup("region", "nation", "order_year")
        .agg(
            F.grouping_id().alias("gid"),
            F.count_distinct("dd_order_key").alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, "nation_year")
        .when(F.col("gid") == 1, "nation")
        .when(F.col("gid") == 3, "region")
        .otherwise("total")
    )
    return g.select(level.alias("grouping_level"), "region", "nation",
                    F.col("order_year").cast("int").alias("order_year"), "orders", "revenue")


def top_customers(sales: DataFrame, customer_dim: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` highest-revenue customers of each region, ties kept.

    ``rank_no`` is 1 + the number of customers of the region with strictly
    greater revenue.  A customer that makes the regional top ``k`` also makes
    the top ``k`` of any subset of its region, so customers are first ranked
    inside ``buckets`` hash buckets per region and only the survivors meet in
    the final per-region ranking; no task sorts a whole region.
    """
    cust = _customer_attrs(customer_dim, "nk_customer_key", "region")
    per_customer = (
        sales.join(cust, "sk_customer_key")
        .groupBy("region", "nk_customer_key")
        .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
        .withColumn("_b", F.pmod(F.xxhash64("nk_customer_key"), F.lit(buckets)))
    )
    local = Window.partitionBy("region", "_b").orderBy(F.col("revenue").desc())
    survivors = per_customer.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return (
        survivors.withColumn("rank_no", F.rank().over(final).cast("int"))
        .where(F.col("rank_no") <= k)
        .select("region", "nk_customer_key", "revenue", "rank_no")
    )
