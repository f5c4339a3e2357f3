"""Latest version per key.

Rows of a key are ranked by a list of ordering columns, greatest first, and
the top row wins.  The operator is an aggregate of ``max(struct(...))``:
each task keeps one candidate per key before the shuffle (map-side combine),
so neither a hot key nor many copies put all of a key's rows in one sort.
Struct comparison puts null below any value, which gives "nulls last" for
a descending order.  When the ordering columns tie, the remaining columns
decide in table order, so the result never depends on the order of the rows;
exact copies collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias("_best"))
        .select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])
    )


def latest_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], texts: Sequence[str] = ()) -> DataFrame:
    """``latest_by`` that leaves long ``texts`` unread where a query does not use them.

    The texts rank last: rows that tie on everything else differ in nothing
    else, so a query without them gets the same values whichever row wins.
    """
    short = [c for c in df.columns if c not in (*keys, *order, *texts)]
    rank = [F.col(c) for c in (*order, *short)]
    best = [F.max(F.struct(*rank)).alias("_best")]
    best += [F.max_by(c, F.struct(*rank, *texts)).alias(c) for c in texts]
    return df.groupBy(*keys).agg(*best).select(
        *[F.col(c) if c in (*keys, *texts) else F.col(f"_best.{c}").alias(c) for c in df.columns])


# Ranking rules of the staged order tables: latest arrival first, then the
# tie-breaks that make the winner independent of file order.
HEADER_KEY = ("o_orderkey",)
HEADER_ORDER = ("o_loaded_at", "o_orderstatus", "o_totalprice")
LINE_KEY = ("l_orderkey", "l_linenumber")
LINE_ORDER = ("l_loaded_at", "l_quantity", "l_extendedprice", "l_discount")


def latest_headers(order_headers: DataFrame) -> DataFrame:
    """Latest version of each order header."""
    return latest_values(order_headers, HEADER_KEY, HEADER_ORDER, ["o_comment"])


def latest_lines(order_lines: DataFrame) -> DataFrame:
    """Latest version of each order line; corrections replace earlier versions."""
    return latest_values(order_lines, LINE_KEY, LINE_ORDER, ["l_comment"])
