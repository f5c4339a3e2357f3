"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.layers import default_root, ensure_checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A corpus table, stored as the Parquet dataset ``<name>.parquet`` of a folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that the cluster names, or one in the warehouse if it names none."""
    return ensure_checkpoint_dir(spark, default_root(spark)).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back.

    The rows are then fixed: later plans neither recompute them nor depend on
    the executors that made them.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_tidily(df: DataFrame) -> DataFrame:
    """``stored``, with the shuffle files that made ``df`` removed as soon as it is written.

    For jobs of many steps, whose files would otherwise pile up until the
    driver's next garbage collection.  Spark makes removed files again if a
    lost executor's work needs them.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return stored(df.select("*"))  # a new query, as the setting is read when a query is made
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def word_count(text: str | Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: list[str], order: str, value: str, name: str,
                  block_bits: int = 12, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` is a 64-bit hash.  Its upper ``block_bits`` bits cut each group
    into blocks of consecutive rows, so a group of any size is summed by many
    tasks: each block starts from the total of the blocks before it, and only
    those totals (at most ``2 ** block_bits`` per group) are added up in one
    place.  ``group`` columns must not be null.
    """
    blocks = rows.withColumn("_block", F.shiftright(order, 64 - block_bits))
    keys = [*group, "_block"]
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_block", "_start", "_inside"))
