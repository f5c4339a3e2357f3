"""Reported figures against the source, and how they moved after a month closed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.calendar import within_calendar
from starmart.functions.timeutil import utc_date
from starmart.operators.latest import HEADER_ORDER, LINE_KEY, LINE_ORDER, latest_values


def reconcile(heads: DataFrame, lines: DataFrame, marts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orders and units per order year in the source and in each mart, side by side.

    ``heads`` and ``lines`` hold the latest version of each order and line;
    ``marts`` maps a name to a fact and its column of units.  Orders without a
    header or date are a year of their own (null).
    """
    exact = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    units = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum("l_quantity").alias("units"))
    source = (heads.select("o_orderkey", F.year("o_orderdate").alias("order_year")).join(units, "o_orderkey", "full_outer")
              .groupBy("order_year").agg(F.count("*").alias("source_orders"), exact("units").alias("source_units")))

    def beside(name: str, fact: DataFrame, column: str) -> DataFrame:
        mart = fact.groupBy(F.year("order_date").alias("mart_year"), "dd_order_key").agg(F.sum(column).alias("units")).groupBy(
            "mart_year").agg(F.count("dd_order_key").alias("mart_orders"), exact("units").alias("mart_units"))
        none = {c: F.coalesce(c, F.lit(0)) for c in ("source_orders", "mart_orders")}
        none |= {c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("source_units", "mart_units")}
        return (source.join(mart, F.col("order_year").eqNullSafe(F.col("mart_year")), "full_outer")
                .select(F.lit(name).alias("table_name"), F.coalesce("order_year", "mart_year").alias("order_year"),
                        *[none[c].alias(c) for c in ("source_orders", "source_units", "mart_orders", "mart_units")]))

    return reduce(DataFrame.unionByName, [beside(name, *mart) for name, mart in marts.items()])


def _first_cut(loaded_at: str) -> Column:
    """The first month start after a row's load: the first cut-off that counts it."""
    return F.add_months(F.trunc(utc_date(loaded_at), "month"), 1)


def restated_months(order_headers: DataFrame, order_lines: DataFrame, offers: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """The figures of each order month at every month start at which one of them changed.

    A version of a header or line counts from the first cut-off after its load
    to that of the version after it.  So one pass over the versions gives each
    order's changes, whose sums per order month add up to the figures at every
    cut-off, as if the fact had been built anew from the rows loaded before it.
    """
    heads = latest_values(order_headers.withColumn("as_of", _first_cut("o_loaded_at")), ["o_orderkey", "as_of"], HEADER_ORDER, ["o_comment"])
    lines = latest_values(order_lines.withColumn("as_of", _first_cut("l_loaded_at")), [*LINE_KEY, "as_of"], LINE_ORDER, ["l_comment"])

    # A line version adds its cost, and takes away that of the version before it.
    costed = lines.join(offers.select("ps_partkey", "ps_suppkey", "ps_supplycost"),
                        (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")), "left")
    cost = F.col("ps_supplycost") * F.col("l_quantity")
    measures = {"lines": F.col("ps_partkey").isNotNull().cast("long"), "costs": cost.isNotNull().cast("long"),
                "cost": F.coalesce(cost, F.lit(0))}
    versions = Window.partitionBy(*LINE_KEY).orderBy("as_of")
    moves = (costed.select(*LINE_KEY, "as_of", *[v.alias(c) for c, v in measures.items()])
             .select(F.col("l_orderkey").alias("o_orderkey"), "as_of",
                     *[(F.col(c) - F.coalesce(F.lag(c).over(versions), F.lit(0))).alias(c) for c in measures])
             .groupBy("o_orderkey", "as_of").agg(*[F.sum(c).alias(c) for c in measures]))

    # Each order's state after each of its changes; an order has a handful of them.
    header = F.struct("o_custkey", "o_orderdate", "o_totalprice").alias("header")
    so_far = Window.partitionBy("o_orderkey").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    states = (heads.select("o_orderkey", "as_of", header).join(moves, ["o_orderkey", "as_of"], "full_outer")
              .select("o_orderkey", "as_of", F.last("header", ignorenulls=True).over(so_far).alias("header"),
                      *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in measures])
              .select("o_orderkey", "as_of", "lines", "costs", "cost", "header.*"))
    known = customer_dim.select(F.col("nk_customer_key").alias("o_custkey")).distinct()
    reported = within_calendar(states.where("lines > 0"), ["o_orderdate"]).join(known, "o_custkey", "left_semi")
    profit = F.when(F.col("costs") > 0, money.round_to(F.col("o_totalprice") - F.col("cost"), 2))
    figures = {"orders": F.lit(1).cast("long"), "revenue": F.coalesce("o_totalprice", F.lit(0)), "gross_profit": F.coalesce(profit, F.lit(0))}
    figures = reported.select("o_orderkey", "as_of", F.trunc("o_orderdate", "month").alias("order_month"),
                              *[v.alias(c) for c, v in figures.items()])

    # A state's figures count from its cut-off and leave at the order's next one.
    ends = states.select("o_orderkey", "as_of", F.lead("as_of").over(Window.partitionBy("o_orderkey").orderBy("as_of")).alias("until"))
    names = ("orders", "revenue", "gross_profit")
    spans = figures.join(ends, ["o_orderkey", "as_of"])
    signed = spans.select("order_month", "as_of", *names).union(
        spans.where("until is not null").select("order_month", "until", *[-F.col(c) for c in names]))
    changes = signed.groupBy("order_month", "as_of").agg(*[F.sum(c).alias(c) for c in names]).where(
        " or ".join(f"{c} != 0" for c in names))
    total = Window.partitionBy("order_month").orderBy("as_of")
    kinds = {"orders": "bigint", "revenue": "decimal(22,2)", "gross_profit": "decimal(28,2)"}
    return changes.select("order_month", "as_of", *[F.sum(c).over(total).cast(kinds[c]).alias(c) for c in names])
