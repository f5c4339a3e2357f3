"""Planning purchases from the suppliers' offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sourcing_plan(lines: DataFrame, partsupp: DataFrame, year: int) -> DataFrame:
    """Cover each part's demand of a ship year from offered stock at the lowest cost.

    ``lines`` has one row per order line.  Each offer gives what the cheaper
    ones before it leave uncovered, up to its stock; of equally cheap offers
    the lower supplier key goes first.  What no offer covers is a row without a
    supplier.  The running totals span the offers of one part, of which there
    are a few, however much the part sells.
    """
    need = (lines.where(F.col("l_shipdate").between(f"{year}-01-01", f"{year}-12-31"))
            .groupBy(F.col("l_partkey").alias("ps_partkey")).agg(F.sum("l_quantity").alias("need")).where("need > 0"))
    offers = partsupp.where("ps_availqty > 0 and ps_supplycost is not null").select(
        "ps_partkey", "ps_suppkey", "ps_availqty", "ps_supplycost").distinct()
    before = Window.partitionBy("ps_partkey").orderBy("ps_supplycost", "ps_suppkey", "ps_availqty").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.greatest(F.col("need") - F.coalesce("earlier", F.lit(0)), F.lit(0))
    used = (offers.withColumn("earlier", F.sum("ps_availqty").over(before)).join(need, "ps_partkey")
            .withColumn("units", F.least(left, F.col("ps_availqty")).cast("decimal(22,2)")).where("units > 0"))
    stock = offers.groupBy("ps_partkey").agg(F.sum("ps_availqty").alias("stock"))
    missing = (need.join(stock, "ps_partkey", "left")
               .withColumn("units", (F.col("need") - F.coalesce("stock", F.lit(0))).cast("decimal(22,2)")).where("units > 0"))
    return used.select("ps_partkey", "ps_suppkey", "units", "ps_supplycost",
                       (F.col("units") * F.col("ps_supplycost")).cast("decimal(35,4)").alias("cost")).unionByName(
        missing.select("ps_partkey", "units"), allowMissingColumns=True)
