"""Data-quality checks: each returns violating rows, or a failure count.

Row checks on one table are fused into a single aggregate pass, and the two
key checks on one column share one grouping, so a report over many checks
scans each table only as often as it has distinct kinds of check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` seen more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that are null in any column or repeated, with their counts."""
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return df.groupBy(*cols).count().where(any_null | (F.col("count") > 1))


def foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-null ``col`` that matches no ``parent_col`` value.

    The parent column need not be unique: the anti-join only asks whether a
    match exists.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti")


def accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Non-null values of ``col`` outside ``values`` (exact match), with their counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def key_failures(df: DataFrame, col: str) -> DataFrame:
    """One row: nulls and distinct repeated non-null values of ``col``.

    Hashed keys are grouped as the 16 bytes that their hex digits stand for.
    """
    text = F.col(col).cast("string")
    digits = text.rlike("^[0-9a-f]{32}$")
    per_value = df.groupBy(F.when(digits, F.unhex(text)).alias("_bytes"), F.when(~digits, F.col(col)).alias("_other")).agg(
        F.count("*").alias("_n"))
    empty = F.col("_bytes").isNull() & F.col("_other").isNull()
    return per_value.agg(
        F.coalesce(F.sum(F.when(empty, F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count_if(~empty & (F.col("_n") > 1)).alias("repeated"),
    )
