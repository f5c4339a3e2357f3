"""What changed between two versions of a table, compared as sets of rows.

Rows are reduced to 128-bit digests and dealt into parts by digest.  A first
pass sums each part's digests; only parts whose sums differ are compared row by
row.  A table that did not change costs two scans and no shuffle to speak of,
and a small change shuffles a small share of the digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4096


def _digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # A hash skips nulls, so each column also says whether it is null.
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return (df.select(F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit("second"), *values).alias("h2"))
            .withColumn("part", F.pmod("h1", F.lit(PARTS)).cast("int")))


def _sums(digests: DataFrame) -> DataFrame:
    low, high = F.col("h2").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("h2", 32)
    return digests.groupBy("part").agg(F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high"))


def row_changes(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row: ``rows_added`` and ``rows_removed``, the distinct rows found only after and only before.

    Columns are matched by name, and those of ``ignore`` are left out.  Nulls
    are equal to each other, and how often a row repeats plays no part.
    """
    columns = [c for c in before.columns if c not in ignore]
    if set(columns) != {c for c in after.columns if c not in ignore}:
        raise ValueError("the two versions have different columns")
    old, new = _digests(before, columns), _digests(after, columns)
    same = _sums(old).join(_sums(new), ["part", "n", "low", "high"]).select("part")
    sides = old.withColumn("is_new", F.lit(False)).union(new.withColumn("is_new", F.lit(True)))
    rows = (sides.join(F.broadcast(same), "part", "left_anti")  # at most PARTS rows
            .groupBy("h1", "h2").agg(F.bool_and("is_new").alias("added"), F.bool_and(~F.col("is_new")).alias("removed")))
    return rows.agg(F.count_if("added").alias("rows_added"), F.count_if("removed").alias("rows_removed"))
