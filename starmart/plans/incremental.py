"""Keeping the deduplicated order fact current from arriving header and line rows.

Each batch (rows loaded after the stored watermark, up to the batch end)
updates the staged latest headers and lines, then recomputes the fact rows of
just the orders whose key appears in the batch and replaces theirs; an order
that no longer qualifies loses its row.  The three tables share their buckets
by order key, so a batch reads and rewrites only the buckets of its orders.  The result after all batches equals
the clean order fact over the whole input.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeutil import to_utc
from starmart.operators.latest import HEADER_KEY, HEADER_ORDER, LINE_KEY, LINE_ORDER
from starmart.operators.upsert import in_window, upsert, watermark_batches
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.sources.buckets import BucketedTable
from starmart.sources.layers import Warehouse
from starmart.sources.raw import Source

# What the fact needs.  The tables' other columns come later, so they never decide which of two rows with
# different values here is the latest.
HEADER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_loaded_at"]
LINE_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
                "l_tax", "l_loaded_at"]

FACT_COLUMNS = ["dd_order_key", *[c for c in facts.SALES_SUMMARY_COLUMNS if c != "dd_order_key"]]


def _staged_columns(rows: DataFrame, table: BucketedTable, needed: list[str]) -> DataFrame:
    """``rows`` with the columns that ``table`` has, or with those needed before its first merge."""
    stored = table.read()
    return rows.select(*(needed if stored is None else stored.columns))


def refresh_sales(wh: Warehouse, src: Source, span: timedelta | None = None) -> DataFrame:
    """Apply every batch after the stored watermark; return the fact table.

    The watermark is stored with the fact, the last table of a batch; a batch
    that stopped before is repeated, which its merges allow.
    """
    staged_heads = BucketedTable(wh, "staging", "latest_headers", HEADER_KEY)
    staged_lines = BucketedTable(wh, "staging", "latest_lines", ["l_orderkey"])
    fact = BucketedTable(wh, "final", "fct_sales_summary_incremental", ["dd_order_key"])
    after = to_utc(fact.progress["watermark"]) if fact.progress else None
    heads_src = _staged_columns(src.order_headers, staged_heads, HEADER_COLUMNS)
    lines_src = _staged_columns(src.order_lines, staged_lines, LINE_COLUMNS)
    loads = heads_src.select(F.col("o_loaded_at").alias("t")).unionByName(
        lines_src.select(F.col("l_loaded_at").alias("t")))
    customers = dims.customer_rows(src.customers.distinct(), src.nations, src.regions)
    offers = src.partsupp.distinct()
    for lo, hi in watermark_batches(loads, "t", after, span):
        new_heads = in_window(heads_src, "o_loaded_at", lo, hi)
        new_lines = in_window(lines_src, "l_loaded_at", lo, hi)
        buckets = sorted({*upsert(staged_heads, new_heads, HEADER_KEY, HEADER_ORDER),
                          *upsert(staged_lines, new_lines, LINE_KEY, LINE_ORDER)})
        touched = new_heads.select(F.col("o_orderkey").alias("k")).unionByName(
            new_lines.select(F.col("l_orderkey").alias("k"))).distinct()
        heads, lines = staged_heads.read(buckets), staged_lines.read(buckets)
        heads = new_heads if heads is None else heads
        lines = new_lines if lines is None else lines
        rows = facts.sales_summary_rows(
            heads.join(touched, F.col("o_orderkey") == F.col("k"), "left_semi"),
            lines.join(touched, F.col("l_orderkey") == F.col("k"), "left_semi"),
            offers, customers).select(*FACT_COLUMNS)
        current = fact.read(buckets)
        if current is not None:
            rows = rows.unionByName(current.join(touched, F.col("dd_order_key") == F.col("k"), "left_anti"))
        fact.replace(buckets, rows, {"watermark": hi.isoformat()})
    for table in (staged_heads, staged_lines, fact):
        table.release_all_superseded()
    return fact.read().select(*FACT_COLUMNS)
