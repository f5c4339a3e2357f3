"""The daily warehouse refresh as one Spark application.

Order: load staging, rebuild the six marts from staging, update the three
type-2 histories with the fresh dimensions, run the checks.  Every table is
written as a new version (histories are appended to) and read back downstream, so no table is ever
overwritten while it is read and a rerun with the same sources and run time
writes identical tables.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import scd2
from starmart.operators.diff import row_changes
from starmart.plans import checks, facts
from starmart.plans import history as hist
from starmart.plans.loads import load_staging
from starmart.plans.marts import PARTITIONED_MARTS, Marts, StagedTables
from starmart.plans.parallel import run_all
from starmart.sources.history_log import HistoryLog
from starmart.sources.layers import Warehouse
from starmart.sources.raw import SOURCE_TABLES, Source

MART_ORDER = ("dim_customer", "dim_supplier", "dim_product", "dim_date", "fct_sales_summary", "fct_order_lineitem")


def materialize(wh: Warehouse, marts: Marts) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the six marts to ``final`` (facts partitioned by order year).

    Returns the marts read back and one row per (table, order year) with the
    rows written; dimensions report a null year.
    """
    built = marts.all()

    def write_one(name: str):
        df = built[name]
        if name in PARTITIONED_MARTS:
            wh.write(facts.with_order_year(df), "final", name, partition_by=["order_year"])
            back = wh.read("final", name)
            count = (back.groupBy(F.col("order_year").cast("int").alias("order_year"))
                     .agg(F.count("*").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "order_year", "row_count"))
            return back.select(*df.columns), count
        back = wh.replace(df, "final", name)
        return back, back.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("int").alias("order_year"), "row_count")

    # The six writes are independent jobs and run concurrently.
    results = run_all([lambda n=n: write_one(n) for n in MART_ORDER])
    written = {n: r[0] for n, r in zip(MART_ORDER, results)}
    return written, reduce(DataFrame.unionByName, [r[1] for r in results])


def update_history(wh: Warehouse, dims: dict[str, DataFrame], run_ts: datetime | str) -> dict[str, DataFrame]:
    """Apply one history run with the freshly built dimensions; returns the histories read back."""
    def one(spec: hist.HistorySpec):
        name = f"{spec.name}_snapshot"
        log = HistoryLog(wh, name)
        log.append(scd2.run_changes(log.read(), dims[spec.name].select(*spec.columns), spec.key, spec.tracked, run_ts))
        return name, log.read()

    return dict(run_all([lambda s=s: one(s) for s in (hist.CUSTOMER, hist.SUPPLIER, hist.PRODUCT)]))


# What a refresh leaves behind, by layer.
REFRESHED = (*(("staging", t) for t in SOURCE_TABLES), *(("final", t) for t in MART_ORDER),
             *(("snapshots", f"{d}_snapshot") for d in ("dim_customer", "dim_supplier", "dim_product")))


def stored_table(wh: Warehouse, layer: str, name: str) -> DataFrame:
    """A table as the last refresh left it; later refreshes don't change what is read here."""
    return HistoryLog(wh, name).read() if layer == "snapshots" else wh.read(layer, name)


def refresh(src: Source, warehouse_dir: str, run_ts: datetime | str) -> DataFrame:
    """Run the whole daily job and report what each layer holds afterwards.

    Check failures are recorded in the stored report (``audit.dq_report``),
    not raised.
    """
    spark = src.spark
    wh = Warehouse(spark, warehouse_dir)
    load_staging(wh, src, SOURCE_TABLES)
    staged = StagedTables(**{t: wh.read("staging", t) for t in SOURCE_TABLES})
    marts = Marts(spark, staged, run_ts)
    written, _ = materialize(wh, marts)
    histories = update_history(wh, written, run_ts)
    report = checks.run_checks(written)
    wh.write(report, "audit", "dq_report")
    rows = [("staging", t, wh.read("staging", t)) for t in SOURCE_TABLES]
    rows += [("final", t, written[t]) for t in MART_ORDER]
    rows += [("snapshots", t, df) for t, df in histories.items()]
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(layer).alias("layer"),
                                                             F.lit(t).alias("table_name"), "row_count")
              for layer, t, df in rows]
    return reduce(DataFrame.unionByName, counts)


def refresh_impact(wh: Warehouse, before: Source, after: Source, run_times: tuple[str, str]) -> DataFrame:
    """Refresh from two states of the source in turn and report the rows that changed in every table.

    The second refresh continues the history of the first.  Build times and
    version ids are left out of the comparison.
    """
    refresh(before, wh.root, run_times[0])
    first = {table: stored_table(wh, *table) for table in REFRESHED}
    refresh(after, wh.root, run_times[1])

    def one(table: tuple[str, str]) -> tuple:
        changes = row_changes(first[table], stored_table(wh, *table), ["created_at", "updated_at", "scd_id"])
        return (*table, *changes.first())

    rows = run_all([lambda t=t: one(t) for t in REFRESHED])
    return wh.spark.createDataFrame(rows, "layer string, table_name string, rows_added bigint, rows_removed bigint")
