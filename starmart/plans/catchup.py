"""Replaying the daily history runs in order, resumable after a stop.

What the outstanding runs change is found in one pass over the history and the
feeds.  The changes are then appended in spans of consecutive days, oldest
first.  Each run's changes go to the dimension's history in a folder of their
own, and with them the number of the last completed run; a restarted job
continues after it, and a finished span is never applied twice.  The sizes
after each run are then added to the dimension's report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import changefeed as cf
from starmart.plans import history as hist
from starmart.plans.parallel import run_all
from starmart.sources.history_log import HistoryLog
from starmart.sources.layers import Warehouse, ensure_checkpoint_dir
from starmart.sources.raw import Source

SPECS = {"customer": hist.CUSTOMER, "supplier": hist.SUPPLIER, "product": hist.PRODUCT}


def all_states(src: Source, first_run=hist.FIRST_RUN, runs: int = hist.RUNS) -> dict[str, DataFrame]:
    return {
        "customer": hist.customer_states(src.customers, src.customer_edits, src.nations, src.regions, first_run, runs),
        "supplier": hist.supplier_states(src.suppliers, src.supplier_edits, src.nations, src.regions, first_run, runs),
        "product": hist.product_states(src.parts, src.partsupp, src.partsupp_edits, src.suppliers,
                                       src.supplier_edits, src.nations, src.regions, first_run, runs),
    }


def snapshot_name(spec: hist.HistorySpec) -> str:
    return f"{spec.name}_snapshot"


def _catch_up_one(wh: Warehouse, dim: str, states: DataFrame, first_run, runs: int, span: int) -> DataFrame:
    """Apply the outstanding runs of one dimension; return its sizes after every run."""
    spec, report = SPECS[dim], f"history_runs_{dim}"
    log = HistoryLog(wh, snapshot_name(spec))
    done = log.progress.get("last_run", -1)
    if done + 1 < runs:
        changes = hist.changes_of_runs(states, spec, log.read(), done + 1, runs - 1).checkpoint(eager=True)
    while done + 1 < runs:
        last = min(done + span, runs - 1)
        log.append(hist.changes_between(changes, first_run, done + 1, last), {"last_run": last})
        done = last
    before = wh.read("audit", report) if wh.exists("audit", report) else None
    reported = -1 if before is None else before.agg(F.max("run")).first()[0]
    if reported < done:
        versions = log.rows().where(F.col("valid_from").isNotNull())
        sizes = hist.counts_after_runs(versions, spec.key, first_run, reported + 1, done, dim)
        wh.write(sizes if before is None else before.unionByName(sizes), "audit", report)
    return wh.read("audit", report)


def catch_up(spark: SparkSession, source_dir: str, warehouse: str | Warehouse, dims=("customer", "supplier", "product"),
             first_run=hist.FIRST_RUN, runs: int = hist.RUNS, span: int = 15) -> DataFrame:
    """Apply runs ``0..runs-1`` in spans of ``span`` days; return the per-run report.

    The report has one row per run: ``run_ts`` and, per dimension, the number
    of versions and of open versions after that run.  Each dimension keeps its
    own progress, so jobs for different dimensions can share a warehouse.
    """
    wh = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    ensure_checkpoint_dir(spark, wh.root)
    states = all_states(Source(spark, source_dir), first_run, runs)
    # The dimensions' histories are independent: they run as concurrent jobs.
    reports = run_all([lambda d=d: _catch_up_one(wh, d, states[d], first_run, runs, span) for d in dims])
    wh.release_all_superseded()
    report = reduce(lambda a, b: a.join(b, "run"), reports)
    cols = [c for d in dims for c in (f"{d}_versions", f"{d}_open")]
    return report.select(cf.run_instant(F.col("run"), first_run).alias("run_ts"), *cols)
