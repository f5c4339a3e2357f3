"""Master-table state from a base table and a change feed.

A feed row carries ``edit_id``, ``op`` (I insert, U update, D delete),
``changed_at`` and ``received_at`` and a full row image (deletes carry only
the key).  The state of a key at instant ``T`` is decided by the latest
change received before ``T``: greatest ``changed_at``, ties by greatest
``edit_id``; a late change never overrides a later one.

``state_at`` answers for one instant.  ``states_by_run`` answers for a whole
series of daily runs at once: a key's state can only change at a run during
whose preceding day one of its changes arrived, so each key is evaluated at
run 0 and at those runs only, with a running maximum over at most one row per
run and key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeutil import instant, to_utc


def _latest_change(feed: DataFrame, payload: Sequence[str]) -> Column:
    return F.max(F.struct(F.col("changed_at"), F.col("edit_id"), F.col("op"),
                          F.struct(*[F.col(c) for c in payload]).alias("row"))).alias("_ev")


def state_at(base: DataFrame, feed: DataFrame, key: Sequence[str], payload: Sequence[str],
             at: datetime | str, keep: Sequence[str] = ()) -> DataFrame:
    """The master table as it stood at instant ``at``.

    ``base`` and ``feed`` are deduplicated (exact copies).  ``payload`` are the
    columns a change sets (nulls included); ``keep`` are base columns a change
    leaves alone (null for keys not in the base).  Output columns: ``key``,
    ``payload``, ``keep``, in the base table's order.
    """
    key = list(key)
    events = feed.distinct().where(F.col("received_at") < instant(at))
    last = events.groupBy(*key).agg(_latest_change(events, payload))
    b = base.distinct()
    joined = b.alias("b").join(last.alias("e"), key, "full_outer")
    present = F.col("e._ev").isNull() | (F.col("e._ev.op") != "D")
    cols = []
    for c in b.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in payload:
            cols.append(F.when(F.col("e._ev").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"e._ev.row.{c}")).alias(c))
        elif c in keep:
            cols.append(F.col(f"b.{c}").alias(c))
    return joined.where(present).select(*cols)


def run_index(ts: Column, first_run: datetime | str) -> Column:
    """Index of the first daily run strictly after ``ts`` (0 for anything before run 0)."""
    secs = F.unix_micros(ts) - F.lit(int(to_utc(first_run).timestamp() * 1_000_000))
    return F.when(secs < 0, F.lit(0)).otherwise(F.floor(secs / F.lit(86_400_000_000)) + 1).cast("int")


def run_instant(idx: Column, first_run: datetime | str) -> Column:
    """The instant of daily run ``idx``."""
    start = int(to_utc(first_run).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(start) + idx.cast("long") * F.lit(86_400_000_000))


def states_by_run(base: DataFrame, feed: DataFrame, key: Sequence[str], payload: Sequence[str],
                  first_run: datetime | str, runs: int, keep: Sequence[str] = ()) -> DataFrame:
    """Each key's state at every run where it may have changed.

    Returns ``run`` (index), ``present`` (false once deleted), and the state
    columns (as ``state_at`` gives them) for run 0 and for each run ``k`` that
    received a change of the key during the day before it.  Between listed
    runs a key's state does not change.
    """
    key = list(key)
    events = feed.distinct().withColumn("run", run_index(F.col("received_at"), first_run)).where(
        F.col("run") < runs)
    per_run = events.groupBy(*key, "run").agg(_latest_change(events, payload))
    upto = Window.partitionBy(*key).orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    latest = per_run.withColumn("_ev", F.max("_ev").over(upto))
    b = base.distinct()
    base_rows = b.select(*key).withColumn("run", F.lit(0))
    runs_of_key = latest.select(*key, "run").unionByName(base_rows).distinct()
    # Latest change at or before each listed run: run 0 may have no change yet.
    at_run = runs_of_key.join(latest, [*key, "run"], "left")
    filled = at_run.withColumn("_ev", F.max("_ev").over(upto))
    in_base = F.col("b._in_base").isNotNull()
    joined = filled.alias("s").join(b.withColumn("_in_base", F.lit(True)).alias("b"), key, "left")
    present = (F.col("s._ev").isNull() & in_base) | (F.col("s._ev").isNotNull() & (F.col("s._ev.op") != "D"))
    cols = []
    for c in b.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in payload:
            cols.append(F.when(F.col("s._ev").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"s._ev.row.{c}")).alias(c))
        elif c in keep:
            cols.append(F.col(f"b.{c}").alias(c))
    return joined.select("run", present.alias("present"), *cols)
