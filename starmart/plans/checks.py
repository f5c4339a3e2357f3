"""The warehouse's 34 data-quality checks and the constraints they prove.

Checks run on the marts after they are written and report one row per check
with its failure count; a failure is reported, not raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.plans.orders import SHIP_MODES

NOT_NULL = {
    "dim_customer": ["sk_customer_key", "nk_customer_key"],
    "dim_supplier": ["sk_supplier_key", "nk_supplier_key"],
    "dim_product": ["sk_part_key", "sk_supplier_key", "nk_part_key"],
    "dim_date": ["date_day"],
    "fct_sales_summary": ["sk_sales_summary", "dd_order_key", "sk_customer_key"],
    "fct_order_lineitem": ["sk_order_lineitem", "dd_order_key", "sk_part_key", "sk_supplier_key"],
}
UNIQUE = {
    "dim_customer": "sk_customer_key",
    "dim_supplier": "sk_supplier_key",
    "dim_product": "sk_part_key",
    "fct_sales_summary": "sk_sales_summary",
    "fct_order_lineitem": "sk_order_lineitem",
}
PRIMARY_KEY = {**UNIQUE, "dim_date": "date_day"}
FOREIGN_KEYS = [
    ("dim_product", "sk_supplier_key", "dim_supplier", "sk_supplier_key"),
    ("fct_sales_summary", "sk_customer_key", "dim_customer", "sk_customer_key"),
    ("fct_order_lineitem", "sk_part_key", "dim_product", "sk_part_key"),
    ("fct_order_lineitem", "sk_supplier_key", "dim_product", "sk_supplier_key"),
]
# Allowed values of the coded columns of the line fact.
ACCEPTED = [
    ("fct_order_lineitem", "order_status", ("P", "F", "O")),
    ("fct_order_lineitem", "return_flag", ("R", "N", "A")),
    ("fct_order_lineitem", "ship_mode", SHIP_MODES),
]



def negative_discounts(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact rows with a negative discount amount, tagged with their fact."""
    a = sales.where(F.col("total_discount_value") < 0).select(
        F.lit("fct_sales_summary").alias("source_table"),
        F.col("total_discount_value").cast("decimal(18,2)").alias("total_discount_value"))
    b = lines.where(F.col("discount_price") < 0).select(
        F.lit("fct_order_lineitem").alias("source_table"),
        F.col("discount_price").cast("decimal(18,2)").alias("total_discount_value"))
    return a.unionByName(b)


def _row(check: str, table: str, column: str, failures) -> "F.Column":
    return F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"), failures.cast("bigint").alias("failures"))


def run_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Run all checks on the marts and return one report row per check.

    Every row-level check of a table (not-null, accepted values, negative
    discounts) is one aggregate pass over it; each key column is grouped once
    for both its unique and primary-key checks; foreign keys are anti-joins of
    the counted child values.
    The negative-discount counts of the two facts are summed at the end, so
    the 34-row report never needs a join of one-row aggregates.
    """
    parts: list[DataFrame] = []
    negative = {"fct_sales_summary": "total_discount_value", "fct_order_lineitem": "discount_price"}
    for table, cols in NOT_NULL.items():
        df = tables[table]
        aggs = {f"nn_{c}": F.count_if(F.col(c).isNull()) for c in cols}
        rows = [_row("not_null", table, c, F.col(f"nn_{c}")) for c in cols]
        for t, col, values in ACCEPTED:
            if t == table:
                bad = F.when(F.col(col).isNotNull() & ~F.col(col).isin(list(values)), F.col(col))
                aggs[f"av_{col}"] = F.count_distinct(bad)
                rows.append(_row("accepted_values", table, col, F.col(f"av_{col}")))
        if table in negative:
            aggs["neg"] = F.count_if(F.col(negative[table]) < 0)
            rows.append(_row("negative_discount", "facts", "discount", F.col("neg")))
        one = df.agg(*[v.alias(k) for k, v in aggs.items()])
        parts.append(one.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    for table, col in PRIMARY_KEY.items():
        kf = q.key_failures(tables[table], col)
        rows = [_row("primary_key", table, col, F.col("nulls") + F.col("repeated"))]
        if UNIQUE.get(table) == col:
            rows.append(_row("unique", table, col, F.col("repeated")))
        parts.append(kf.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = q.foreign_key(tables[child].groupBy(col).agg(F.count("*").alias("_n")), col, tables[parent], pcol)
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit("foreign_key").alias("check_name"), F.lit(child).alias("table_name"),
            F.lit(col).alias("column_name"), "failures"))
    report = reduce(DataFrame.unionByName, parts).groupBy("check_name", "table_name", "column_name").agg(
        F.sum("failures").cast("bigint").alias("failures"))
    return report.withColumn("passed", F.col("failures") == 0)


CONSTRAINT_CHECKS = ("unique", "primary_key", "foreign_key")


def validated_constraints(report: DataFrame) -> DataFrame:
    """Key constraints the report proved: passed unique, primary-key and foreign-key checks."""
    refs = {(c, col): f"{p}.{pc}" for c, col, p, pc in FOREIGN_KEYS}
    ref_expr = F.lit(None).cast("string")
    for (c, col), target in refs.items():
        ref_expr = F.when((F.col("check_name") == "foreign_key") & (F.col("table_name") == c)
                          & (F.col("column_name") == col), F.lit(target)).otherwise(ref_expr)
    return report.where(F.col("check_name").isin(*CONSTRAINT_CHECKS) & F.col("passed")).select(
        "table_name", "column_name", F.col("check_name").alias("constraint_type"), ref_expr.alias("referenced"))
