"""Analyses of order and line history over the latest version of each row.

Inputs are the staged tables; each analysis first reduces headers and lines
to their latest versions (``operators.latest``) so that copies count once and
corrections replace the versions they correct.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.operators.ranking import count_before, nearest_rank_values
from starmart.operators.running import running_totals
from starmart.sources.layers import default_root, ensure_checkpoint_dir

# Allowed ship modes, as the warehouse's accepted-values check lists them.
SHIP_MODES = ("REG AIR", "MAIL", "RAIL", "SHIP", "TRUCK", "AIR", "FOB")


def clean_mode(col: str = "l_shipmode"):
    """Ship mode with spaces trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(F.col(col)))


def clean_type(col: str = "p_type"):
    return F.upper(F.trim(F.col(col)))


def days_between(later: str, earlier: str):
    return F.datediff(F.col(later), F.col(earlier))


# -- delivery ----------------------------------------------------------------

def supplier_on_time(lines: DataFrame) -> DataFrame:
    """Share of each supplier's lines received by the committed date."""
    return (
        lines.where(F.col("l_commitdate").isNotNull())
        .groupBy("l_suppkey")
        .agg(F.count("*").alias("lines"),
             F.count_if(F.col("l_receiptdate") <= F.col("l_commitdate")).alias("on_time"))
        .withColumn("rate", money.ratio(F.col("on_time"), F.col("lines")))
    )


def ship_mode_lead_time(lines: DataFrame) -> DataFrame:
    """Line count and average, shortest and longest transit days per ship mode and ship year."""
    days = days_between("l_receiptdate", "l_shipdate")
    return (
        lines.select(clean_mode().alias("ship_mode"), F.year("l_shipdate").alias("ship_year"), days.alias("d"))
        .where(F.col("ship_mode").isNotNull())
        .groupBy("ship_mode", "ship_year")
        .agg(F.count("*").alias("lines"), F.avg(F.col("d").cast("double")).alias("avg_days"),
             F.min("d").cast("int").alias("min_days"), F.max("d").cast("int").alias("max_days"))
    )


def late_shipments(lines: DataFrame) -> DataFrame:
    """Every line received after its committed date, with days late."""
    return lines.where(
        F.col("l_commitdate").isNotNull() & (F.col("l_receiptdate") > F.col("l_commitdate"))
    ).select(
        "l_orderkey", "l_linenumber", "l_suppkey",
        days_between("l_receiptdate", "l_commitdate").cast("int").alias("days_late"),
        clean_mode().alias("ship_mode"),
    )


def return_rate_by_type(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Share of returned lines per part type (case and spaces folded)."""
    p = parts.select("p_partkey", "p_type").distinct()
    return (
        lines.select("l_partkey", "l_returnflag")
        .join(p, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy(clean_type().alias("part_type"))
        .agg(F.count("*").alias("lines"), F.count_if(F.col("l_returnflag") == "R").alias("returned"))
        .withColumn("rate", money.ratio(F.col("returned"), F.col("lines")))
    )


def supplier_share_of_part(lines: DataFrame) -> DataFrame:
    """Suppliers per part and the largest supplier's share of the part's units."""
    per_pair = lines.groupBy("l_partkey", "l_suppkey").agg(F.sum("l_quantity").alias("u"))
    # Most units first, then the smallest supplier key.
    best = F.max(F.struct(F.col("u"), (-F.col("l_suppkey")).alias("neg_supp")))
    per_part = per_pair.groupBy("l_partkey").agg(
        F.count("*").alias("suppliers"),
        F.sum("u").cast("decimal(22,2)").alias("units"),
        best.alias("top"),
    )
    return per_part.select(
        "l_partkey", "suppliers", "units",
        (-F.col("top.neg_supp")).alias("top_suppkey"),
        money.ratio(F.col("top.u"), F.col("units")).alias("top_share"),
    )


def supplier_scorecard(lines: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Volume, cost of units, on-time delivery and returns per supplier."""
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost").distinct()
    joined = lines.select("l_suppkey", "l_partkey", "l_quantity", "l_commitdate", "l_receiptdate",
                          "l_returnflag").join(
        offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")),
        "left")
    with_commit = F.col("l_commitdate").isNotNull()
    return joined.groupBy("l_suppkey").agg(
        F.count("*").alias("lines"),
        F.sum("l_quantity").cast("decimal(22,2)").alias("units"),
        F.coalesce(F.sum(F.col("ps_supplycost") * F.col("l_quantity")), F.lit(0)).cast("decimal(28,4)")
        .alias("cost_of_units"),
        money.ratio(F.count_if(with_commit & (F.col("l_receiptdate") <= F.col("l_commitdate"))),
                    F.nullif(F.count_if(with_commit), F.lit(0))).alias("on_time_rate"),
        money.ratio(F.count_if(F.col("l_returnflag") == "R"), F.count("*")).alias("return_rate"),
    )


# -- customers ---------------------------------------------------------------

def customer_lifetime_value(headers: DataFrame) -> DataFrame:
    """First and last order, order count and billed total per ordering customer."""
    return (
        headers.groupBy("o_custkey")
        .agg(F.count("*").alias("orders"), F.min("o_orderdate").alias("first_order"),
             F.max("o_orderdate").alias("last_order"),
             F.sum("o_totalprice").cast("decimal(22,2)").alias("total_billed"))
        .withColumn("avg_order", money.ratio(F.col("total_billed"), F.col("orders")))
    )


def _score(before: str, n: str = "_size"):
    return (F.lit(1) + F.floor(F.lit(5) * F.col(before) / F.col(n))).cast("int")


def customer_rfm(headers: DataFrame, as_of: date | str = "2001-07-01") -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per ordering customer.

    A score is ``1 + floor(5 * (r - 1) / n)`` with ``r - 1`` the number of
    customers strictly before, so ties share a score.  Ranks are exact and
    computed without sorting all customers in one task.
    """
    dated = headers.where(F.col("o_orderdate").isNotNull())
    per = dated.groupBy("o_custkey").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("o_orderdate")).cast("int").alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("o_totalprice").cast("decimal(22,2)").alias("monetary"),
    )
    # One row per customer feeds three rankings: cut its lineage once.
    ensure_checkpoint_dir(per.sparkSession, default_root(per.sparkSession))
    per = per.checkpoint(eager=True)
    # One number: the count of ordering customers, taken as a literal.
    n = per.count()
    r = count_before(per, "recency_days", descending=True).withColumnRenamed("_before", "_rb").drop("_ties")
    f = count_before(r, "frequency").withColumnRenamed("_before", "_fb").drop("_ties")
    m = count_before(f, "monetary").withColumnRenamed("_before", "_mb").drop("_ties").withColumn("_size", F.lit(n))
    return m.select(
        "o_custkey", "recency_days", "frequency", "monetary",
        _score("_rb").alias("r_score"), _score("_fb").alias("f_score"), _score("_mb").alias("m_score"),
    )


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month, how many ordered N months later."""
    active = headers.where(F.col("o_orderdate").isNotNull()).select(
        "o_custkey", F.trunc("o_orderdate", "month").alias("m")).distinct()
    cohorts = active.groupBy("o_custkey").agg(F.min("m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        active.join(cohorts, "o_custkey")
        .withColumn("month_offset", F.months_between("m", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active"))
        .join(sizes, "cohort_month")
        .withColumn("retention", money.ratio(F.col("active"), F.col("cohort_size")))
        .select("cohort_month", "month_offset", "active", "cohort_size", "retention")
    )


def running_revenue_by_customer(headers: DataFrame) -> DataFrame:
    """Each order with its position and running billed total within its customer.

    Orders are cut into blocks by order date, so one very large customer is
    spread over many tasks (see ``operators.running``).
    """
    dated = headers.where(F.col("o_orderdate").isNotNull()).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    r = running_totals(dated, ["o_custkey"], "o_orderdate", ["o_orderkey"], "o_totalprice")
    return r.select(
        "o_orderkey", "o_custkey", "o_orderdate",
        F.col("running_count").cast("bigint").alias("order_seq"),
        F.col("running_sum").cast("decimal(22,2)").alias("cumulative_billed"),
    )


def order_size_distribution(headers: DataFrame) -> DataFrame:
    """Exact count, minimum, nearest-rank median, 90th and 99th percentile and maximum per order year."""
    dated = headers.where(F.col("o_orderdate").isNotNull()).select(
        F.year("o_orderdate").alias("order_year"), "o_totalprice")
    pct = nearest_rank_values(dated, "o_totalprice", [0.5, 0.9, 0.99], ["order_year"])
    ends = dated.groupBy("order_year").agg(F.min("o_totalprice").alias("min_total"),
                                           F.max("o_totalprice").alias("max_total"))
    return pct.join(ends, "order_year").select(
        F.col("order_year").cast("int"), F.col("n").cast("bigint").alias("orders"), "min_total",
        F.col("p_0").alias("p50"), F.col("p_1").alias("p90"), F.col("p_2").alias("p99"), "max_total")


# -- approximate and sampled -------------------------------------------------

def approx_distinct_customers(headers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per order month (copies included).

    One HyperLogLog sketch of ``2 ** lg_k`` buckets per month, in one pass.
    Small months are counted exactly, as the sketch keeps few values as they are.
    """
    return (headers.where(F.col("o_orderdate").isNotNull())
            .groupBy(F.trunc("o_orderdate", "month").alias("order_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("o_custkey", lg_k)).cast("bigint").alias("customers")))


def approx_order_value_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per order year."""
    dated = headers.where(F.col("o_orderdate").isNotNull())
    q = F.percentile_approx("o_totalprice", [0.5, 0.9, 0.99], accuracy)
    return dated.groupBy(F.year("o_orderdate").cast("int").alias("order_year")).agg(
        F.count("*").alias("orders"), q.alias("q")
    ).select("order_year", "orders",
             F.col("q")[0].cast("decimal(12,2)").alias("p50"),
             F.col("q")[1].cast("decimal(12,2)").alias("p90"),
             F.col("q")[2].cast("decimal(12,2)").alias("p99"))


def approx_top_parts(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Parts on at least ``min_share`` of a ship year's lines, with their share.

    Counts per (year, part) are a combinable aggregate, so shares are exact at
    the cost of one small shuffle; a best-selling part is pre-aggregated in
    every task before the shuffle.
    """
    per = lines.groupBy(F.year("l_shipdate").cast("int").alias("ship_year"), "l_partkey").agg(
        F.count("*").alias("c"))
    totals = per.groupBy("ship_year").agg(F.sum("c").alias("t"))
    return (
        per.join(F.broadcast(totals), "ship_year")
        .withColumn("share_est", F.col("c") / F.col("t"))
        .where(F.col("share_est") >= min_share)
        .select("ship_year", "l_partkey", "share_est")
    )


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` within its stratum.

    The draw is a hash of seed, stratum and key, so the same seed and input
    give the same sample on any partitioning.
    """
    bits = F.xxhash64(F.lit(seed), F.col(stratum), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    u = bits / F.lit(float(2 ** 63))
    return df.where(u < F.lit(fraction))


def stratified_order_sample(headers: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of orders drawn within each order priority."""
    return stratified_sample(headers, "o_orderpriority", "o_orderkey", fraction, seed).select(
        "o_orderkey", "o_orderpriority", "o_totalprice")


# -- parts and offers --------------------------------------------------------

def part_pair_affinity(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of parts bought in the same order, with the number of such orders.

    An order has at most seven line numbers, so the pairs per order are
    bounded; the pair counts are a combinable aggregate.
    """
    op = lines.select("l_orderkey", "l_partkey").distinct()
    # One number: the count of distinct orders, taken as a literal.
    total_orders = lines.select("l_orderkey").distinct().count()
    a, b = op.alias("a"), op.alias("b")
    pairs = (
        a.join(b, (F.col("a.l_orderkey") == F.col("b.l_orderkey")) & (F.col("a.l_partkey") < F.col("b.l_partkey")))
        .groupBy(F.col("a.l_partkey").alias("part_a"), F.col("b.l_partkey").alias("part_b"))
        .agg(F.count("*").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    return pairs.select("part_a", "part_b", "orders",
                        money.ratio(F.col("orders"), F.lit(total_orders)).alias("support"))


def stock_cover(partsupp: DataFrame, lines: DataFrame, start: str = "2000-01-01",
                end: str = "2000-12-31") -> DataFrame:
    """Months of the last year's demand that offered stock covers, per part."""
    stock = partsupp.select("ps_partkey", "ps_suppkey", "ps_availqty").distinct().groupBy("ps_partkey").agg(
        F.sum("ps_availqty").cast("bigint").alias("available"))
    sold = lines.where(F.col("l_shipdate").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).groupBy(
        "l_partkey").agg(F.sum("l_quantity").alias("u"))
    return stock.join(sold, F.col("ps_partkey") == F.col("l_partkey"), "left").select(
        "ps_partkey", "available",
        F.coalesce("u", F.lit(0)).cast("decimal(22,2)").alias("units_12m"),
        F.try_divide(F.col("available").cast("double"),
                     F.col("u").cast("double") / F.lit(12.0)).alias("cover_months"),
    ).withColumn("cover_months", F.when(F.col("units_12m") == 0, None).otherwise(F.col("cover_months")))


def supplier_cost_variance(partsupp: DataFrame) -> DataFrame:
    """Spread of supply cost across the offers of each part with two or more offers."""
    offers = partsupp.where(F.col("ps_supplycost").isNotNull()).select(
        "ps_partkey", "ps_suppkey", "ps_availqty", "ps_supplycost", "ps_comment").distinct()
    return (
        offers.groupBy("ps_partkey")
        .agg(F.count("*").alias("offers"), F.min("ps_supplycost").alias("min_cost"),
             F.max("ps_supplycost").alias("max_cost"))
        .where(F.col("offers") >= 2)
        .withColumn("spread_ratio", money.ratio(F.col("max_cost"), F.col("min_cost")))
    )


def part_profitability_rank(lines: DataFrame, partsupp: DataFrame, parts: DataFrame) -> DataFrame:
    """Profit of every sold part from its lines and supply costs, ranked within its part type."""
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost").distinct()
    p = parts.select("p_partkey", "p_type").distinct()
    per = (
        lines.select("l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount")
        .join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(p, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy(clean_type().alias("part_type"), "p_partkey")
        .agg(F.sum(money.discounted("l_extendedprice", "l_discount")).cast("decimal(28,4)").alias("net_revenue"),
             F.coalesce(F.sum(F.col("ps_supplycost") * F.col("l_quantity")), F.lit(0)).cast("decimal(28,2)")
             .alias("cost"))
        .withColumn("profit", (F.col("net_revenue") - F.col("cost")).cast("decimal(29,4)"))
    )
    # One row per part feeds both the value counts and the join back: cut its lineage once.
    ensure_checkpoint_dir(per.sparkSession, default_root(per.sparkSession))
    ranked = count_before(per.checkpoint(eager=True), "profit", ["part_type"], descending=True)
    return ranked.select("part_type", "p_partkey", "net_revenue", "cost", "profit",
                         (F.col("_before") + 1).cast("int").alias("rank_no"))


def line_header_reconciliation(headers: DataFrame, lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders whose billed total differs from the sum of their lines' charges by more than a cent."""
    charges = lines.groupBy("l_orderkey").agg(
        money.round_to(F.sum(money.charge("l_extendedprice", "l_discount", "l_tax")), 2).alias("line_total"))
    return (
        headers.select("o_orderkey", "o_totalprice")
        .join(charges, F.col("o_orderkey") == F.col("l_orderkey"))
        .withColumn("difference", (F.col("o_totalprice") - F.col("line_total")).cast("decimal(18,2)"))
        .where(F.abs("difference") > F.lit(tolerance).cast("decimal(4,2)"))
        .select("o_orderkey", "o_totalprice", "line_total", "difference")
    )


def order_backlog(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Open and partly filled orders (status ``O`` or ``P``) per order month.

    Counts the orders, their billed total, and their lines with those already
    shipped (line status ``F``).  The feeds write some statuses in lower case.
    """
    status = F.upper("o_orderstatus")
    open_orders = headers.where(status.isin("O", "P") & F.col("o_orderdate").isNotNull()).select(
        "o_orderkey", F.trunc("o_orderdate", "month").alias("order_month"), status.alias("o_orderstatus"), "o_totalprice")
    per_order = lines.groupBy("l_orderkey").agg(
        F.count("*").alias("n_lines"), F.count_if(F.upper("l_linestatus") == "F").alias("n_shipped"))
    return (
        open_orders.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "left")
        .groupBy("order_month", "o_orderstatus")
        .agg(F.count("*").alias("orders"), F.sum("o_totalprice").cast("decimal(22,2)").alias("billed"),
             F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
             F.coalesce(F.sum("n_shipped"), F.lit(0)).cast("bigint").alias("lines_shipped"))
    )


def discount_bands(lines: DataFrame) -> DataFrame:
    """Lines, units and net revenue per discount band (whole percent) and ship year."""
    band = F.floor(F.col("l_discount") * 100).cast("int")
    return lines.groupBy(F.year("l_shipdate").cast("int").alias("ship_year"), band.alias("discount_pct")).agg(
        F.count("*").alias("lines"),
        F.sum("l_quantity").cast("decimal(22,2)").alias("units"),
        F.sum(money.discounted("l_extendedprice", "l_discount")).cast("decimal(28,4)").alias("net_revenue"),
    )


def customer_churn(headers: DataFrame, factor: float = 2.0) -> DataFrame:
    """Customers whose last order is older than ``factor`` times their usual gap between orders.

    The usual gap is the mean gap between consecutive orders,
    ``(last - first) / (orders - 1)``, so it needs no ordering of a customer's
    orders; "now" is the latest order date of the history.  Customers with a
    single dated order have no gap and are left out, and so is the placeholder
    date 1900-01-01.
    """
    dated = headers.where(F.col("o_orderdate") > F.lit("1900-01-01").cast("date"))
    # One value: the latest order date, taken as a literal.
    now = dated.agg(F.max("o_orderdate")).first()[0]
    per = dated.groupBy("o_custkey").agg(
        F.count("*").alias("orders"), F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order")).where(F.col("orders") >= 2)
    gap = F.datediff("last_order", "first_order").cast("double") / (F.col("orders") - 1).cast("double")
    since = F.datediff(F.lit(now).cast("date"), F.col("last_order")).cast("int")
    return per.where(since > F.lit(factor) * gap).select(
        "o_custkey", "orders", "first_order", "last_order", gap.alias("mean_gap_days"), since.alias("days_since_last"))


def supplier_transit_trend(lines: DataFrame) -> DataFrame:
    """Per supplier and ship month: lines and the exact nearest-rank median of transit days."""
    t = lines.select("l_suppkey", F.trunc("l_shipdate", "month").alias("ship_month"),
                     F.datediff("l_receiptdate", "l_shipdate").alias("transit_days"))
    med = nearest_rank_values(t, "transit_days", [0.5], ["l_suppkey", "ship_month"])
    return med.select("l_suppkey", "ship_month", F.col("n").cast("bigint").alias("lines"),
                      F.col("p_0").cast("int").alias("median_days"))
