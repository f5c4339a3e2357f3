"""Running totals per group that stay parallel when one group is huge.

A running sum over ``Window.partitionBy(group)`` sorts a whole group in one
task.  Here rows are first cut into blocks (for example, one day of a
customer's orders): block totals are summed per group over the (few) blocks,
and the running sum inside each block starts from the total of the blocks
before it.  A customer with a large share of all orders is then spread over
as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: Sequence[str], block: str, within: Sequence[str],
                   value: str) -> DataFrame:
    """Add ``running_count`` (position from 1) and ``running_sum`` of ``value``.

    Rows are ordered by ``block`` then ``within`` inside each ``group``; the
    order must be total (``within`` should end in a unique key).
    """
    group = list(group)
    blocks = df.groupBy(*group, block).agg(F.count("*").alias("_bc"), F.sum(value).alias("_bs"))
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *group, block,
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_oc"),
        F.sum("_bs").over(before).alias("_os"),
    )
    inside = Window.partitionBy(*group, block).orderBy(*within).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({"_lc": F.count("*").over(inside), "_ls": F.sum(value).over(inside)})
    return (
        local.join(offsets, [*group, block])
        .withColumn("running_count", F.col("_oc") + F.col("_lc"))
        .withColumn("running_sum", F.coalesce(F.col("_os"), F.lit(0)) + F.col("_ls"))
        .drop("_bc", "_bs", "_oc", "_os", "_lc", "_ls")
    )
