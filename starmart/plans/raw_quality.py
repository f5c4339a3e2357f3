"""Quality of the raw feeds, before anything reaches the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.orders import SHIP_MODES

# Allowed values of the coded raw columns.
RAW_ACCEPTED = [
    ("order_headers", "o_orderstatus", ("F", "O", "P")),
    ("order_lines", "l_returnflag", ("R", "A", "N")),
    ("order_lines", "l_linestatus", ("O", "F")),
    ("order_lines", "l_shipmode", SHIP_MODES),
    ("customers", "c_mktsegment", ("RETAIL", "WHOLESALE", "INDUSTRIAL", "HOSPITALITY", "PUBLIC")),
]

# Relations the warehouse joins on: child columns -> parent table and columns.
RELATIONS = [
    ("order_lines", ("l_orderkey",), "order_headers", ("o_orderkey",)),
    ("order_lines", ("l_partkey", "l_suppkey"), "partsupp", ("ps_partkey", "ps_suppkey")),
    ("order_lines", ("l_partkey",), "parts", ("p_partkey",)),
    ("order_lines", ("l_suppkey",), "suppliers", ("s_suppkey",)),
    ("order_headers", ("o_custkey",), "customers", ("c_custkey",)),
    ("customers", ("c_nationkey",), "nations", ("n_nationkey",)),
    ("suppliers", ("s_nationkey",), "nations", ("n_nationkey",)),
    ("partsupp", ("ps_partkey",), "parts", ("p_partkey",)),
    ("partsupp", ("ps_suppkey",), "suppliers", ("s_suppkey",)),
    ("nations", ("n_regionkey",), "regions", ("r_regionkey",)),
]


def relation_name(child_cols, parent_cols) -> str:
    def side(cols):
        return cols[0] if len(cols) == 1 else "(" + ",".join(cols) + ")"
    return f"{side(child_cols)}->{side(parent_cols)}"


def _short(text: Column) -> Column:
    """A text of up to 32 characters, or the 33 characters that stand for a longer one."""
    return F.when(F.length(text) <= 32, text).when(text.isNotNull(), F.concat(F.md5(text), F.lit("#")))


def profile(name: str, df: DataFrame) -> DataFrame:
    """Row count, nulls and exact distinct non-null values of every column.

    Columns are unpivoted to ``(column_name, value as text)`` so one grouped
    distinct count covers them all; the text form of each type is one-to-one,
    so distinct texts are distinct values.  Of texts over 32 characters only a
    digest is shuffled.  Columns of an empty table report zeros.
    """
    # Two instants in the hour that a clock change repeats read the same as text.
    df = df.withColumns({c: F.unix_micros(c) for c, kind in df.dtypes if kind == "timestamp"})
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _short(F.col(c).cast("string")).alias("v")) for c in cols
    ])).alias("x")).select("x.*")
    per = long.groupBy("column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count_distinct("v").alias("distinct_values"),
    )
    zero = F.lit(0).cast("bigint")
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string").join(per, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_count", "distinct_values")])


def duplicates(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows, distinct rows, distinct keys and keys with conflicting versions."""
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_key = copies.groupBy(*key).agg(F.count("*").alias("_rows"), F.sum("_n").alias("_all"))
    return per_key.agg(
        F.sum("_all").cast("bigint").alias("row_count"),
        F.sum("_rows").cast("bigint").alias("distinct_rows"),
        F.count("*").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_rows") >= 2).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
             F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"), "distinct_keys", "conflicting_keys")


def orphans(child: DataFrame, child_cols, parent: DataFrame, parent_cols) -> DataFrame:
    """One row: child rows, rows with a null key and non-null keys without a parent.

    The child keys meet the distinct parent keys in one left join (no row is
    repeated, as parent keys are distinct) and one aggregate counts all three.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in child_cols])
    pk = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)]).distinct().withColumn(
        "_found", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(child_cols)])
    joined = child.select(*child_cols).join(pk, cond, "left")
    return joined.agg(
        F.count("*").cast("bigint").alias("child_rows"),
        F.count_if(any_null).cast("bigint").alias("null_rows"),
        F.count_if(~any_null & F.col("_found").isNull()).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(relation_name(child_cols, parent_cols)).alias("relation"), "child_rows", "null_rows",
             "orphan_rows")


def bad_values(name: str, df: DataFrame, col: str, values) -> DataFrame:
    """Distinct values of ``col`` outside ``values`` (exact match), with occurrences."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).agg(
        F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("bad_value"),
        "row_count")


# Validation rules for raw order lines: name and the condition that fails it.
def line_rules():
    c = F.col
    return [
        ("neg_discount", c("l_discount") < 0),
        ("high_discount", c("l_discount") > F.lit(0.10).cast("decimal(12,2)")),
        ("bad_tax", c("l_tax").isNull() | (c("l_tax") < 0) | (c("l_tax") > F.lit(0.08).cast("decimal(12,2)"))),
        ("bad_return_flag", c("l_returnflag").isNull() | ~c("l_returnflag").isin("R", "A", "N")),
        ("bad_ship_mode", c("l_shipmode").isNull() | ~c("l_shipmode").isin(*SHIP_MODES)),
        ("missing_commit", c("l_commitdate").isNull()),
        ("receipt_before_ship", c("l_receiptdate") < c("l_shipdate")),
    ]


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (failures with reasons, passing rows).

    Failures have one row per input row occurrence and failed rule.  Both
    outputs come from one pass over a column of failed rule names.
    """
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in line_rules()]),
                      lambda x: x.isNotNull())
    tagged = lines.withColumn("_failed", failed)
    quarantine = tagged.select("l_orderkey", "l_linenumber", "l_loaded_at",
                               F.explode("_failed").alias("rule_name"))
    passing = tagged.where(F.size("_failed") == 0).drop("_failed")
    return quarantine, passing


def fact_drop_reasons(headers: DataFrame, lines: DataFrame, partsupp: DataFrame, customer_dim: DataFrame,
                      sales: DataFrame) -> DataFrame:
    """Why each order missing from the order fact dropped out: the first reason that applies."""
    keys = headers.select("o_orderkey").distinct()
    dropped = keys.join(sales.select(F.col("dd_order_key").alias("o_orderkey")).distinct(), "o_orderkey",
                        "left_anti")
    with_lines = lines.select(F.col("l_orderkey").alias("o_orderkey")).distinct().withColumn("has_lines",
                                                                                            F.lit(True))
    offers = partsupp.select("ps_partkey", "ps_suppkey").distinct()
    with_offer = (
        lines.join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")),
                   "left_semi")
        .select(F.col("l_orderkey").alias("o_orderkey")).distinct().withColumn("has_offer", F.lit(True))
    )
    known = (
        headers.join(customer_dim.select("nk_customer_key").distinct(),
                     F.col("o_custkey") == F.col("nk_customer_key"), "left_semi")
        .select("o_orderkey").distinct().withColumn("known_customer", F.lit(True))
    )
    flagged = dropped.join(with_lines, "o_orderkey", "left").join(with_offer, "o_orderkey", "left").join(
        known, "o_orderkey", "left")
    reason = (
        F.when(F.col("has_lines").isNull(), "no_lines")
        .when(F.col("has_offer").isNull(), "no_offer")
        .when(F.col("known_customer").isNull(), "unknown_customer")
        .otherwise("outside_calendar")
    )
    return flagged.select("o_orderkey", reason.alias("reason"))
