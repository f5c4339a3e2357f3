"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored_tidily


def _settled(hung: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another."""
    ends = hung.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
                                         F.struct(F.col("root").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("e"))
    return (ends.groupBy("e.id").agg(F.sum("e.hangs").alias("hangs"), F.max("e.holds").alias("holds"))
            .where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty())


def component_roots(links: DataFrame) -> DataFrame:
    """For each linked node but the smallest of its component: node, root.

    ``links`` has the columns ``a`` and ``b``.  Each pass hangs a node's larger
    neighbours on its smallest one, then does the same among the smaller ones,
    until every node hangs on its root.  The passes grow with the logarithm of
    the longest chain, and no node's neighbours are ever gathered in one place.
    """
    hung = stored_tidily(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .distinct())
    while not _settled(hung):
        around = hung.union(hung.select("root", "node")).toDF("at", "next")
        least = around.groupBy("at").agg(F.min("next").alias("least")).select("at", F.least("at", "least").alias("least"))
        larger = around.where("next > at").join(least, "at").select(F.col("next").alias("at"), F.col("least").alias("next"))
        least = larger.groupBy("at").agg(F.min("next").alias("least"))
        hung = stored_tidily(larger.join(least, "at").where("next != least").select(F.col("next"), F.col("least"))
                             .union(least.select("at", "least")).toDF("node", "root").distinct())
    return hung
