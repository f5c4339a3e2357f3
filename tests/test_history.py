"""Type-2 history: the one-pass replay equals applying the runs one by one."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from starmart.operators import scd2
from starmart.operators.changefeed import state_at
from starmart.plans import dimensions as dims
from starmart.plans import history as hist
from starmart.sources.raw import Source
from tests.compare import rows_of_spark

RUNS = 8
FIRST = "2025-01-20T00:00:00Z"


def _sequential_customer(src: Source, runs: int):
    h = None
    for ts in hist.run_times(FIRST, runs):
        state = state_at(src.customers, src.customer_edits, ["c_custkey"], hist.CUSTOMER_PAYLOAD, ts,
                         keep=["c_comment"])
        dim = dims.dim_customer(state, src.nations, src.regions, ts)
        h = scd2.apply(h, dim, "sk_customer_key", hist.CUSTOMER.tracked, ts).checkpoint()
    return h


def test_customer_replay_equals_sequential(spark, sf001):
    src = Source(spark, sf001)
    seq = _sequential_customer(src, RUNS)
    states = hist.customer_states(src.customers, src.customer_edits, src.nations, src.regions, FIRST, RUNS)
    one_pass = hist.apply_runs(states, hist.CUSTOMER, None, 0, RUNS - 1)
    cols = [*hist.CUSTOMER.columns, *scd2.HISTORY_COLUMNS]
    assert sorted(rows_of_spark(one_pass.select(*cols)), key=repr) == sorted(rows_of_spark(seq.select(*cols)), key=repr)
    # Each key has exactly one open version.
    assert one_pass.where(F.col("valid_to").isNull()).groupBy("sk_customer_key").count().where("count > 1").count() == 0


def test_spans_give_same_history(spark, sf001):
    src = Source(spark, sf001)
    states = hist.customer_states(src.customers, src.customer_edits, src.nations, src.regions, FIRST, RUNS)
    whole = hist.apply_runs(states, hist.CUSTOMER, None, 0, RUNS - 1)
    part = hist.apply_runs(states, hist.CUSTOMER, None, 0, 2).cache()
    part = hist.apply_runs(states, hist.CUSTOMER, part, 3, RUNS - 1)
    assert sorted(rows_of_spark(whole), key=repr) == sorted(rows_of_spark(part), key=repr)


def test_rerun_of_a_run_changes_nothing(spark, sf001):
    src = Source(spark, sf001)
    ts = datetime(2025, 1, 20, tzinfo=timezone.utc)
    state = state_at(src.customers, src.customer_edits, ["c_custkey"], hist.CUSTOMER_PAYLOAD, ts, keep=["c_comment"])
    dim = dims.dim_customer(state, src.nations, src.regions, ts)
    h1 = scd2.apply(None, dim, "sk_customer_key", hist.CUSTOMER.tracked, ts).cache()
    h2 = scd2.apply(h1, dim, "sk_customer_key", hist.CUSTOMER.tracked, ts)
    assert sorted(rows_of_spark(h1), key=repr) == sorted(rows_of_spark(h2), key=repr)


def test_manual_history_scenario(spark, sf0001):
    """Insert, rename, untracked change, null phone, delete and restore over seven daily runs."""
    src = Source(spark, sf0001)
    base = src.customers.distinct()
    nat = src.nations.select("n_nationkey").first()[0]
    # A made-up customer inserted by run 2.
    new_row = spark.createDataFrame(
        [(900000000001, "TESTING NAME", "TESTING ADDRESS", nat, "12-345-678-9101", None, "RETAIL", "TESTING COMMENT")],
        base.schema)
    keys = [r.c_custkey for r in base.join(src.nations, F.col("c_nationkey") == F.col("n_nationkey"))
            .select("c_custkey").distinct().orderBy("c_custkey").limit(3).collect()]
    k1, k2, k3 = keys
    original = base.where(F.col("c_custkey") == k1).first().c_name
    steps = [
        base,
        base.unionByName(new_row).withColumn("c_name", F.when(F.col("c_custkey") == k1, "TESTING UPDATE NAME")
                                             .otherwise(F.col("c_name"))),
    ]
    steps.append(steps[1])
    steps.append(steps[1].withColumn("c_acctbal", F.when(F.col("c_custkey") == k2, F.lit(1).cast("decimal(12,2)"))
                                     .otherwise(F.col("c_acctbal"))))
    steps.append(steps[3].withColumn("c_phone", F.when(F.col("c_custkey") == k3, F.lit(None)).otherwise(F.col("c_phone"))))
    steps.append(steps[4].where(F.col("c_custkey") != k2))
    steps.append(steps[5].withColumn("c_name", F.when(F.col("c_custkey") == k1, F.lit(original))
                                     .otherwise(F.col("c_name"))))
    n = dims.dim_customer(base, src.nations, src.regions, FIRST).count()
    expected = [(n, n), (n + 2, n + 1), (n + 2, n + 1), (n + 2, n + 1), (n + 3, n + 1), (n + 3, n + 1), (n + 4, n + 1)]
    h = None
    for ts, source, (versions, open_) in zip(hist.run_times(FIRST, 7), steps, expected):
        dim = dims.dim_customer(source, src.nations, src.regions, ts)
        h = scd2.apply(h, dim, "sk_customer_key", hist.CUSTOMER.tracked, ts).checkpoint()
        assert (h.count(), h.where(F.col("valid_to").isNull()).count()) == (versions, open_)
    # The untracked balance change kept the stored balance of the open version.
    old_bal = base.where(F.col("c_custkey") == k2).first().c_acctbal
    assert h.where((F.col("nk_customer_key") == k2) & F.col("valid_to").isNull()).first().account_balance == old_bal


def test_catchup_report_matches_final_histories(spark, sf0001):
    import tempfile

    from starmart import jobs
    report = jobs.refresh_catchup(spark, sf0001, warehouse_dir=tempfile.mkdtemp(prefix="wh-"), span=40)
    rows = report.orderBy("run_ts").collect()
    assert len(rows) == hist.RUNS
    for a, b in zip(rows, rows[1:]):
        for c in ("customer_versions", "supplier_versions", "product_versions", "customer_open"):
            assert b[c] >= a[c]
    last = rows[-1]
    for dim, fn in (("customer", jobs.snapshot_customer), ("supplier", jobs.snapshot_supplier),
                    ("product", jobs.snapshot_product)):
        h = fn(spark, sf0001)
        assert last[f"{dim}_versions"] == h.count()
        assert last[f"{dim}_open"] == h.where(F.col("valid_to").isNull()).count()


def test_product_replay_equals_sequential(spark, sf001):
    src = Source(spark, sf001)
    h = None
    for ts in hist.run_times(FIRST, RUNS):
        offers = state_at(src.partsupp, src.partsupp_edits, ["ps_partkey", "ps_suppkey"], hist.OFFER_PAYLOAD, ts,
                          keep=["ps_comment"])
        supp = state_at(src.suppliers, src.supplier_edits, ["s_suppkey"], hist.SUPPLIER_PAYLOAD, ts,
                        keep=["s_comment"])
        sdim = dims.dim_supplier(supp, src.nations, src.regions, ts)
        pdim = dims.dim_product(src.parts.distinct(), offers, sdim, ts).select(*hist.PRODUCT.columns)
        h = scd2.apply(h, pdim, hist.PRODUCT.key, hist.PRODUCT.tracked, ts).checkpoint()
    states = hist.product_states(src.parts, src.partsupp, src.partsupp_edits, src.suppliers, src.supplier_edits,
                                 src.nations, src.regions, FIRST, RUNS)
    one_pass = hist.apply_runs(states, hist.PRODUCT, None, 0, RUNS - 1)
    cols = [*hist.PRODUCT.columns, *scd2.HISTORY_COLUMNS]
    assert sorted(rows_of_spark(one_pass.select(*cols)), key=repr) == sorted(rows_of_spark(h.select(*cols)), key=repr)


def test_catchup_resumes_after_a_stop(spark, sf0001):
    import tempfile

    from starmart.plans import catchup
    from starmart.sources.history_log import HistoryLog
    from starmart.sources.layers import Warehouse
    root = tempfile.mkdtemp(prefix="wh-")
    # The first attempt stops after run 49; the restart continues from run 50.
    catchup.catch_up(spark, sf0001, root, dims=("customer",), runs=50, span=20)
    assert HistoryLog(Warehouse(spark, root), "dim_customer_snapshot").progress["last_run"] == 49
    resumed = catchup.catch_up(spark, sf0001, root, dims=("customer",), span=20)
    fresh = catchup.catch_up(spark, sf0001, tempfile.mkdtemp(prefix="wh-"), dims=("customer",), span=106)
    assert sorted(resumed.collect()) == sorted(fresh.collect())
    h1 = HistoryLog(Warehouse(spark, root), "dim_customer_snapshot").read()
    assert h1.count() == fresh.orderBy(F.desc("run_ts")).first().customer_versions


def test_history_as_of_shows_the_last_run_before_the_instant(spark, sf001):
    from starmart import jobs
    at = "2025-02-01T12:00:00Z"
    view = jobs.history_as_of(spark, sf001, at)
    assert view.groupBy("sk_customer_key").count().where("count > 1").count() == 0
    src = Source(spark, sf001)
    last_run = "2025-02-01T00:00:00Z"
    state = state_at(src.customers, src.customer_edits, ["c_custkey"], hist.CUSTOMER_PAYLOAD, last_run,
                     keep=["c_comment"])
    dim = dims.dim_customer(state, src.nations, src.regions, last_run)
    tracked = list(hist.CUSTOMER.tracked)
    got = {r.sk_customer_key: tuple(r[c] for c in tracked) for r in view.collect()}
    want = {r.sk_customer_key: tuple(r[c] for c in tracked) for r in dim.collect()}
    # Every key in that run's dimension shows its tracked values; keys that left keep their last version.
    assert all(got[k] == v for k, v in want.items())
    assert set(want) <= set(got)


@pytest.mark.parametrize("dim", ["customer", "supplier", "product"])
def test_catchup_stopped_between_its_writes_applies_no_run_twice(spark, sf0001, monkeypatch, dim):
    import tempfile

    from starmart.plans import catchup
    from starmart.sources.history_log import HistoryLog
    from starmart.sources.layers import Warehouse
    root, name = tempfile.mkdtemp(prefix="wh-"), f"dim_{dim}_snapshot"
    write = Warehouse.write

    def stops_at_report(self, df, layer, *args, **kwargs):
        if layer == "audit":
            raise RuntimeError("stopped")
        return write(self, df, layer, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", stops_at_report)
    with pytest.raises(RuntimeError, match="stopped"):
        catchup.catch_up(spark, sf0001, root, dims=(dim,), runs=30, span=30)
    monkeypatch.undo()
    catchup.catch_up(spark, sf0001, root, dims=(dim,), runs=30, span=30)
    whole = tempfile.mkdtemp(prefix="wh-")
    catchup.catch_up(spark, sf0001, whole, dims=(dim,), runs=30, span=30)
    got, expected = (rows_of_spark(HistoryLog(Warehouse(spark, r), name).read()) for r in (root, whole))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_history_jobs_share_a_warehouse(spark, sf0001, tmp_path):
    from starmart import jobs
    root = str(tmp_path)
    customers = jobs.snapshot_customer(spark, sf0001, root).count()
    suppliers = jobs.snapshot_supplier(spark, sf0001, root).count()
    last = jobs.refresh_catchup(spark, sf0001, root, span=106).orderBy(F.desc("run_ts")).first()
    assert (last.customer_versions, last.supplier_versions) == (customers, suppliers)
    # Nothing is outstanding, so a repeated job leaves the history as it is.
    assert jobs.snapshot_customer(spark, sf0001, root).count() == customers


def test_an_older_run_is_refused(spark):
    incoming = spark.createDataFrame([("a", 1)], "k string, v int")
    history = scd2.apply(None, incoming, "k", ["v"], "2025-01-02T00:00:00Z")
    with pytest.raises(ValueError, match="older"):
        scd2.apply(history, incoming, "k", ["v"], "2025-01-01T00:00:00Z")


def test_a_run_appends_only_what_changed(spark, tmp_path):
    from starmart.sources.history_log import HistoryLog
    from starmart.sources.layers import Warehouse
    log = HistoryLog(Warehouse(spark, str(tmp_path)), "people")
    days = [{k: 0 for k in range(500)}, {k: int(k in (3, 4)) for k in range(501)}, {k: int(k == 3) for k in range(2, 501)}]
    whole, sizes = None, []
    for day, values in enumerate(days, start=1):
        incoming, ts = spark.createDataFrame(list(values.items()), "k int, v int"), f"2025-01-0{day}T00:00:00Z"
        for _ in range(2):  # a repeated run adds nothing
            log.append(scd2.run_changes(log.read(), incoming, "k", ["v"], ts))
            sizes.append(log.rows().count())
        whole = scd2.apply(whole, incoming, "k", ["v"], ts).checkpoint()
    assert sizes == [500, 500, 505, 505, 507, 507]  # 500; 3 opened and 2 ended; 1 opened and 1 ended
    assert {tuple(r) for r in log.read().collect()} == {tuple(r) for r in whole.collect()}


def test_an_empty_history_keeps_its_columns(spark, tmp_path):
    from starmart.sources.history_log import HistoryLog
    from starmart.sources.layers import Warehouse
    log = HistoryLog(Warehouse(spark, str(tmp_path)), "people")
    none = spark.createDataFrame([], "k int, v int")
    log.append(scd2.run_changes(log.read(), none, "k", ["v"], "2025-01-01T00:00:00Z"))
    assert log.read().columns == ["k", "v", *scd2.HISTORY_COLUMNS] and log.read().count() == 0
    log.append(scd2.run_changes(log.read(), none, "k", ["v"], "2025-01-02T00:00:00Z"))
    assert log.read().count() == 0


def test_a_catchup_reads_the_history_once_for_all_spans(spark, tmp_path, monkeypatch):
    from starmart.plans import catchup
    from starmart.sources.history_log import HistoryLog
    from starmart.sources.layers import Warehouse
    monkeypatch.setitem(catchup.SPECS, "thing", hist.HistorySpec("dim_thing", "k", ("v",), ("k", "v", "note")))
    changes = [("a", 1, "x", 0), ("b", 1, None, 0), ("a", 1, "y", 1), ("a", 2, "z", 2), ("b", None, "x", 3), ("c", 5, "x", 3),
               ("a", 3, "x", 5), ("b", 1, "x", 6), ("c", 5, "y", 6)]
    states = spark.createDataFrame(changes, "k string, v int, note string, run int").withColumn(
        "run_ts", F.timestamp_micros(F.lit(1734307200000000) + F.col("run").cast("long") * 86400000000))
    reads, read = [], HistoryLog.read
    monkeypatch.setattr(HistoryLog, "read", lambda self: reads.append(1) or read(self))

    def history(name, *steps):
        wh = Warehouse(spark, str(tmp_path / name))
        for runs, span in steps:
            reads.clear()
            catchup._catch_up_one(wh, "thing", states, hist.FIRST_RUN, runs, span)
            assert len(reads) == 1
        return sorted(rows_of_spark(read(HistoryLog(wh, "dim_thing_snapshot"))), key=repr)

    whole = history("whole", (7, 7))
    assert len(whole) == 7
    assert history("spans", (7, 2)) == whole
    assert history("resumed", (3, 1), (7, 2)) == whole
