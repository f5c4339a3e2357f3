"""Restarts, replays and batch boundaries of the incremental and streaming jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.latest import latest_lines
from starmart.sources.history_log import HistoryLog
from starmart.sources.layers import Warehouse
from starmart.sources.raw import Source
from tests.compare import rows_of_spark


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b.select(*a.columns)), key=repr)


def _drops(src_dir, table, time_col, pieces):
    """Split a table into file drops by load time; returns the drop files, oldest first."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    times = t.column(time_col)
    lo, hi = pc.min(times).as_py(), pc.max(times).as_py()
    step = (hi - lo) / pieces
    out = []
    for i in range(pieces):
        a, b = lo + step * i, (lo + step * (i + 1) if i < pieces - 1 else hi)
        mask = pc.and_(pc.greater_equal(times, a), pc.less_equal(times, b) if i == pieces - 1 else pc.less(times, b))
        out.append(t.filter(mask))
    return out


def test_upserts_do_not_depend_on_batch_boundaries(spark, sf001):
    a = jobs.order_line_upsert(spark, sf001, span_days=90)
    b = jobs.order_line_upsert(spark, sf001, span_days=2000)
    _same(a, b)
    _same(a, latest_lines(Source(spark, sf001).order_lines))


def test_incremental_fact_resumes_and_matches_clean_fact(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    first = jobs.incremental_sales_summary(spark, sf001, warehouse_dir=root, span_days=400)
    again = jobs.incremental_sales_summary(spark, sf001, warehouse_dir=root, span_days=400)
    _same(first, again)
    _same(first, jobs.fct_sales_summary_clean(spark, sf001))


def test_staging_load_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    r1 = jobs.staging_load(spark, sf001, warehouse_dir=root)
    snap = {t: rows_of_spark(Warehouse(spark, root).read("staging", t)) for t in ("customers", "order_lines")}
    r2 = jobs.staging_load(spark, sf001, warehouse_dir=root)
    assert sorted(r1.collect()) == sorted(r2.collect())
    assert all(r.status == "loaded" and r.source_rows == r.staged_rows for r in r2.collect())
    for t, rows in snap.items():
        assert sorted(rows_of_spark(Warehouse(spark, root).read("staging", t)), key=repr) == sorted(rows, key=repr)


def test_staging_load_reports_a_failed_table_and_continues(spark, sf001):
    from starmart.plans.loads import load_staging

    class Broken(Source):
        def table(self, name):
            if name == "parts":
                raise OSError("made-up read failure for the test")
            return super().table(name)

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    rep = {r.table_name: r for r in load_staging(wh, Broken(spark, sf001), ["regions", "parts", "nations"]).collect()}
    assert rep["parts"].status == "failed" and rep["parts"].staged_rows == 0
    assert rep["nations"].status == "loaded"


def test_update_touches_every_copy_and_nothing_else(spark, sf001):
    base = Source(spark, sf001).customers
    key = base.groupBy("c_custkey").count().where("count > 1").first()
    k = key.c_custkey if key else base.first().c_custkey
    out = jobs.source_update(spark, sf001, where=F.col("c_custkey") == k,
                             assignments={"c_name": F.lit("RENAMED")})
    assert out.count() == base.count()
    assert out.where(F.col("c_custkey") == k).where(F.col("c_name") != "RENAMED").count() == 0
    _same(out.where(F.col("c_custkey") != k), base.where(F.col("c_custkey") != k))
    none = jobs.source_update(spark, sf001, where=F.col("c_custkey") == -1, assignments={"c_name": F.lit("X")})
    _same(none, base)


def test_archive_rerun_adds_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    jobs.snapshot_archive(spark, sf001, warehouse_dir=root)
    wh = Warehouse(spark, root)
    n1 = wh.read("archive", "dim_customer_snapshot").count()
    assert HistoryLog(wh, "dim_customer_snapshot").read().where(
        F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.lit("2025-02-01 00:00:00+00:00").cast("timestamp"))
    ).count() == 0
    arch = wh.read("archive", "dim_customer_snapshot")
    live = HistoryLog(wh, "dim_customer_snapshot").read()
    assert arch.join(live, ["sk_customer_key", "valid_from"], "left_semi").count() == 0
    assert n1 > 0
    jobs.snapshot_archive(spark, sf001, warehouse_dir=root)
    assert Warehouse(spark, root).read("archive", "dim_customer_snapshot").count() == n1


def test_rearchiving_replaces_dates(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    first = {(r.table_name, r.load_date): r.row_count for r in jobs.raw_archive(spark, sf0001, warehouse_dir=root).collect()}
    jobs.raw_archive(spark, sf0001, warehouse_dir=root)
    for table in ("order_headers", "order_lines"):
        back = spark.read.parquet(f"{root}/archive/raw/{table}")
        assert back.count() == Source(spark, sf0001).table(table).count()
        per_date = {r.load_date: r["count"] for r in back.groupBy("load_date").count().collect()}
        assert per_date == {d: n for (t, d), n in first.items() if t == table}


def test_offer_price_history_against_a_python_replay(spark, sf0001):
    """Replay the offer feed in plain Python: versions change on cost only."""
    from datetime import datetime, timezone

    start = datetime(2024, 12, 16, tzinfo=timezone.utc)
    src = Source(spark, sf0001)
    base = {(r.ps_partkey, r.ps_suppkey): (r.ps_supplycost,) for r in src.partsupp.distinct().collect()}
    events = {}
    for r in src.partsupp_edits.distinct().collect():
        k = (r.ps_partkey, r.ps_suppkey)
        slot = events.setdefault(k, {}).get(r.changed_at)
        if slot is None or r.edit_id > slot[0]:
            events[k][r.changed_at] = (r.edit_id, r.op, (r.ps_supplycost,))
    expected = set()
    for k in set(base) | set(events):
        seq = ([(start, "I", base[k])] if k in base else []) + [
            (t, op, v) for t, (_, op, v) in sorted(events.get(k, {}).items())]
        current, opened = None, []
        for t, op, v in seq:
            if op == "D":
                if current is not None:
                    opened[-1][2] = t
                current = None
            elif current is None or current != v:
                if current is not None:
                    opened[-1][2] = t
                opened.append([t, v, None])
                current = v
        expected |= {(*k, *v, t, end) for t, v, end in opened}

    def norm(v):
        return v.astimezone(timezone.utc) if isinstance(v, datetime) else v

    got = {tuple(norm(v) for v in r) for r in jobs.offer_price_history(spark, sf0001).collect()}
    assert got == {tuple(norm(v) for v in e) for e in expected}


STREAMS = {
    "stream_line_ingest": ("order_lines", "staging/order_lines_latest/buckets", "w"),
    "stream_daily_revenue": ("order_lines", "final/daily_revenue", "v"),
    "stream_header_ingest": ("order_headers", "staging/order_headers_latest/buckets", "w"),
    "stream_order_status": ("order_headers", "final/orders_by_status", "v"),
    "offer_cost_current": ("partsupp_edits", "staging/offer_state", "v"),
    "customer_history_event_time": ("customer_edits", "final/customer_history_event_time", "v"),
}


@pytest.mark.parametrize("job", STREAMS)
def test_a_catch_up_over_many_files_merges_once(spark, sf0001, tmp_path, job):
    table, stored, letter = STREAMS[job]
    for name in ("customers", "partsupp"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    rows = pq.read_table(f"{sf0001}/{table}.parquet")
    for i in range(4):
        pq.write_table(rows.slice(i * len(rows) // 4, (i + 1) * len(rows) // 4 - i * len(rows) // 4),
                       tmp_path / f"{table}-{i}.parquet")
    root = str(tmp_path / "wh")
    got = getattr(jobs, job)(spark, str(tmp_path), warehouse_dir=root)
    _same(got, getattr(jobs, job)(spark, sf0001))
    numbers = [int(n[1:]) for n in os.listdir(f"{root}/{stored}") if n[0] == letter and n[1:].isdigit()]
    # The base tables of the change feeds are version 1.
    assert max(numbers) == (2 if table.endswith("_edits") else 1)
