"""Exact ranks and order statistics without a single-task window.

A window with no partition (or with a handful of huge partitions) sorts all
rows in one task.  ``count_before`` instead works on the distinct values with
their multiplicities, cut into value slices: slice boundaries are quantiles of
the distinct values (a bounded list computed once), each value's slice is
found by binary search, the slice totals give each slice its offset within its
group, and a window per ``(group, slice)`` finishes the count.  A slice is a
function of the value alone, so equal values share a slice (ties get the same
count) and recomputing a lost partition gives the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.layers import default_root, ensure_checkpoint_dir


def _sliced(values: DataFrame, slices: int | None) -> DataFrame:
    """Add ``_pid``, the value slice of ``_v`` (boundaries from approximate quantiles)."""
    from pyspark.ml.feature import Bucketizer

    spark = values.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = values.select(F.col("_v").cast("double").alias("_d"))
    cuts = d.approxQuantile("_d", [i / n for i in range(1, n)], 1.0 / (4 * n)) if n > 1 else []
    if not cuts:
        return values.withColumn("_pid", F.lit(0))
    # At most n - 1 boundaries: a bounded list on the driver.
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    keyed = values.withColumn("_d", F.col("_v").cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_d", outputCol="_b", handleInvalid="keep").transform(keyed)
    return bucketed.withColumn("_pid", F.col("_b").cast("int")).drop("_d", "_b")


def count_before(df: DataFrame, value: str | Column, groups: Sequence[str] = (), descending: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Add ``_before``: rows of the same group strictly before this row's value,
    and ``_ties``: rows of the group with the same value.

    The order is ascending, or descending with ``descending=True``; null values
    get null counts.  ``partitions`` is the number of value slices (default:
    the session's shuffle partitions).
    """
    v = F.col(value) if isinstance(value, str) else value
    key = -v if descending else v
    keyed = df.withColumn("_v", key)
    counts = keyed.where(F.col("_v").isNotNull()).groupBy(*groups, "_v").agg(F.count("*").alias("_n"))
    # The distinct values are read by the quantile pass and by the ranking:
    # a reliable checkpoint in the shared folder computes them once.
    ensure_checkpoint_dir(counts.sparkSession, default_root(counts.sparkSession))
    ranged = _sliced(counts.checkpoint(eager=True), partitions)
    slice_totals = ranged.groupBy(*groups, "_pid").agg(F.sum("_n").alias("_slice"))
    # Offsets of each slice within its group.
    offsets = slice_totals.withColumn(
        "_offset",
        F.sum("_slice").over(Window.partitionBy(*groups).orderBy("_pid")
                             .rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*groups, "_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    ranks = (
        local.join(offsets, [*groups, "_pid"])
        .select(*groups, "_v", (F.col("_offset") + F.col("_local")).alias("_before"), F.col("_n").alias("_ties"))
    )
    return keyed.join(ranks, [*groups, "_v"], "left").drop("_v")


def group_sizes(df: DataFrame, groups: Sequence[str] = (), value: str | None = None) -> DataFrame:
    """Rows per group (non-null ``value`` rows if given), as ``_size``."""
    src = df.where(F.col(value).isNotNull()) if value else df
    if groups:
        return src.groupBy(*groups).agg(F.count("*").alias("_size"))
    return src.agg(F.count("*").alias("_size"))


def nearest_rank_values(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                        partitions: int | None = None) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    For each ``p`` the value at position ``ceil(p * n)`` of the group's values
    sorted ascending (positions from 1; at least position 1).  Returns one row
    per group with columns ``p_<index>`` in the order of ``probs``, plus ``n``.
    """
    groups = list(groups)
    ranked = count_before(df.select(*groups, value), value, groups, partitions=partitions)
    distinct_vals = ranked.select(*groups, value, "_before", "_ties").distinct()
    if groups:
        with_n = distinct_vals.join(group_sizes(df, groups, value), groups)
    else:
        with_n = distinct_vals.withColumn("_size", F.lit(df.where(F.col(value).isNotNull()).count()))
    picks = []
    for i, p in enumerate(probs):
        pos = F.greatest(F.ceil(F.lit(p) * F.col("_size")), F.lit(1))
        hit = (F.col("_before") < pos) & (pos <= F.col("_before") + F.col("_ties"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(f"p_{i}"))
    return with_n.groupBy(*groups).agg(F.first("_size").alias("n"), *picks)
