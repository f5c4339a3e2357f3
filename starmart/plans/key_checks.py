"""Key checks that follow the daily loads.

A full check of the keys reads everything loaded so far, every day.  Here the
rows per order and per order line are kept as counts, and a day's check reads
its new rows and the counts of the orders that they touch.  Every figure of a
day is the day before's plus what the new rows changed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeutil import as_date, instant, utc_date
from starmart.sources.buckets import BucketedTable
from starmart.sources.layers import Warehouse

FIGURES = ("header_rows", "line_rows", "repeated_orders", "repeated_lines", "orphan_lines")
REPORT = "daily_key_checks"


def _loaded(rows: DataFrame, order: str, line: str | None, loaded_at: str, after: date | None, until: date | None) -> DataFrame:
    """Rows per order (and line), and load date, among the loads after one date and up to another."""
    if after:
        rows = rows.where(F.col(loaded_at) >= instant(str(after + timedelta(days=1))))
    if until:
        rows = rows.where(F.col(loaded_at) < instant(str(until + timedelta(days=1))))
    number = F.col(line) if line else F.lit(None)
    return rows.groupBy(F.col(order).alias("order_key"), number.cast("int").alias("line_number"),
                        utc_date(loaded_at).alias("load_date")).agg(F.count("*").alias("rows"))


def _daily_changes(counts: DataFrame) -> DataFrame:
    """What each load date adds to the figures; ``counts`` without a load date were loaded before all of them.

    A key counts as repeated from the date on which its second row arrives,
    and a line as orphan from its own date to that of its order's first header.
    """
    is_header, start = F.col("line_number").isNull(), F.lit("0001-01-01").cast("date")
    key = Window.partitionBy("order_key", "line_number").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    c = (counts.withColumn("so_far", F.sum("rows").over(key))
         .withColumn("since", F.coalesce("load_date", start))
         .withColumn("header_since", F.min(F.when(is_header, F.col("since"))).over(Window.partitionBy("order_key"))))
    repeated = ((F.col("so_far") > 1) & (F.col("so_far") - F.col("rows") < 2)).cast("long")
    orphan = ~is_header & (F.col("header_since").isNull() | (F.col("header_since") > F.col("since")))
    none = F.lit(0).cast("long")

    def change(day, **figures):
        return F.struct(day.alias("load_date"), *[figures.get(f, none).alias(f) for f in FIGURES])

    lines = change(F.col("load_date"), line_rows=F.col("rows"), repeated_lines=repeated,
                   orphan_lines=F.when(orphan, F.col("rows")).otherwise(none))
    arrival = change(F.col("load_date"), header_rows=F.col("rows"), repeated_orders=repeated)
    found = change(F.when(orphan, F.col("header_since")), orphan_lines=-F.col("rows"))
    return (c.select(F.inline(F.array(F.when(is_header, arrival).otherwise(lines), found)))
            .where(F.col("load_date").isNotNull()).groupBy("load_date").agg(*[F.sum(f).alias(f) for f in FIGURES]))


def check_loads(wh: Warehouse, headers: DataFrame, lines: DataFrame, until: date | str | None = None) -> DataFrame:
    """Check the loads that no earlier call has checked, up to ``until``; one row per load date checked so far.

    The result is stored before the counts, and the counts carry the last date
    they cover, so a call after a stop repeats the days that were not finished.
    """
    state = BucketedTable(wh, "audit", "order_row_counts", ["order_key"])
    last = as_date(state.progress["last_date"]) if state.progress else None
    until = as_date(until) if until else None
    new = (_loaded(headers, "o_orderkey", None, "o_loaded_at", last, until)
           .unionByName(_loaded(lines, "l_orderkey", "l_linenumber", "l_loaded_at", last, until)).checkpoint())
    newest = new.agg(F.max("load_date")).first()[0]
    if newest is None and wh.exists("audit", REPORT):
        return wh.read("audit", REPORT)
    touched = state.touched(new)
    before = state.read(touched)
    counts = new if before is None else new.unionByName(before.select(
        "order_key", "line_number", F.lit(None).cast("date").alias("load_date"), "rows"))
    checked = wh.read("audit", REPORT).where(F.col("load_date") <= F.lit(last)) if last else None
    totals = checked.orderBy(F.desc("load_date")).first() if last else dict.fromkeys(FIGURES, 0)
    by_date = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # a row per date
    report = _daily_changes(counts).select("load_date", *[(F.sum(f).over(by_date) + totals[f]).alias(f) for f in FIGURES])
    wh.write(report if checked is None else checked.unionByName(report), "audit", REPORT)
    if newest:
        state.replace(touched, counts.groupBy("order_key", "line_number").agg(F.sum("rows").alias("rows")),
                      {"last_date": str(newest)})
    return wh.read("audit", REPORT)
