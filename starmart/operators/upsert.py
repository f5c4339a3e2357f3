"""Merging arriving rows into a staged table that keeps the latest version per key.

The merge is ``latest_by`` over the stored rows and the new ones, and rewrites
only the buckets of the staged table that new rows fall into.  It is
idempotent (merging the same rows again changes nothing) and independent of
how rows are split into batches, which is what makes both the watermark
batches and the streaming micro-batches safe to replay after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeutil import instant, to_utc
from starmart.operators.latest import latest_by
from starmart.sources.buckets import BucketedTable
from starmart.sources.layers import Warehouse


def merge_latest(stored: DataFrame | None, arriving: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    rows = arriving if stored is None else stored.unionByName(arriving.select(*stored.columns))
    return latest_by(rows, keys, order)


def upsert(table: BucketedTable, arriving: DataFrame, keys: Sequence[str], order: Sequence[str],
           progress: dict | None = None) -> list[int]:
    """Merge ``arriving`` into a stored table and return the buckets rewritten.

    ``keys`` may be finer than the columns that the table is bucketed by.
    """
    buckets = table.touched(arriving)
    table.replace(buckets, merge_latest(table.read(buckets), arriving, keys, order), progress)
    return buckets


def watermark_batches(source: DataFrame, loaded_at: str, after: datetime | None,
                      span: timedelta | None = None) -> list[tuple[datetime, datetime]]:
    """Load-time windows ``(lo, hi]`` covering the rows after the watermark.

    Without ``span`` everything after the watermark is one batch, as a daily
    run would take it.  Only the minimum and maximum load time are brought to
    the driver.
    """
    rows = source if after is None else source.where(F.col(loaded_at) > instant(after))
    lo, hi = rows.agg(F.min(loaded_at), F.max(loaded_at)).first()
    if lo is None:
        return []
    lo, hi = to_utc(lo), to_utc(hi)
    start = after if after is not None else lo - timedelta(microseconds=1)
    if span is None:
        return [(start, hi)]
    out = []
    while start < hi:
        end = min(start + span, hi)
        out.append((start, end))
        start = end
    return out


def in_window(df: DataFrame, loaded_at: str, lo: datetime, hi: datetime) -> DataFrame:
    return df.where((F.col(loaded_at) > instant(lo)) & (F.col(loaded_at) <= instant(hi)))


def incremental_upsert(wh: Warehouse, source: DataFrame, layer: str, name: str, keys: Sequence[str],
                       order: Sequence[str], loaded_at: str, span: timedelta | None = None) -> DataFrame:
    """Process the rows after the stored watermark in load-time batches.

    Each batch's rows and the new watermark take effect together, so a restart
    resumes at the first unfinished batch and a repeated batch changes nothing.
    """
    table = BucketedTable(wh, layer, name, keys)
    after = to_utc(table.progress["watermark"]) if table.progress else None
    for lo, hi in watermark_batches(source, loaded_at, after, span):
        upsert(table, in_window(source, loaded_at, lo, hi), keys, order, {"watermark": hi.isoformat()})
    table.release_all_superseded()
    stored = table.read()
    return source.where("false") if stored is None else stored.select(*source.columns)
