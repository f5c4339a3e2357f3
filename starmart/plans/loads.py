"""Loads into the warehouse layers: staging, writable source copies, edits and archives."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timeutil import utc_date
from starmart.plans.parallel import run_all
from starmart.sources.layers import Warehouse
from starmart.sources.raw import Source

LOAD_REPORT_SCHEMA = "table_name string, source_rows bigint, staged_rows bigint, status string"


def _copy(wh: Warehouse, df: DataFrame, layer: str, name: str) -> int:
    """Write ``df`` as a new version of ``layer.name``; rows are counted during the write."""
    obs = Observation(f"rows_{layer}_{name}")
    wh.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), layer, name)
    return int(obs.get["rows"])


def _count_current(wh: Warehouse, layer: str, name: str) -> int:
    return wh.read(layer, name).count() if wh.exists(layer, name) else 0


def load_staging(wh: Warehouse, src: Source, tables: Sequence[str], on_error: str = "continue") -> DataFrame:
    """Copy each source table verbatim into ``staging``; one report row per table.

    A table's staging copy is replaced only when its new copy has committed,
    so a failed load leaves the previous copy in place and is reported as
    ``failed`` with the rows that copy still holds.  With ``on_error="raise"``
    the first failure stops the load.
    """
    def load_one(name: str) -> tuple:
        try:
            source_rows = _copy(wh, src.table(name), "staging", name)
            return (name, source_rows, wh.read("staging", name).count(), "loaded")
        except Exception:
            if on_error == "raise":
                raise
            try:
                source_rows = src.table(name).count()
            except Exception:
                source_rows = None
            return (name, source_rows, _count_current(wh, "staging", name), "failed")

    # Tables load independently, as concurrent Spark jobs.
    rows = run_all([lambda n=n: load_one(n) for n in tables])
    return wh.spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def staged(wh: Warehouse, tables: Iterable[str]) -> dict[str, DataFrame]:
    return {t: wh.read("staging", t) for t in tables}


def clone_sources(wh: Warehouse, src: Source, tables: Sequence[str]) -> DataFrame:
    """Copy raw tables into the writable ``source`` layer; one row per table with the copy's rows."""
    rows = run_all([lambda n=n: (n, _copy(wh, src.table(n), "source", n)) for n in tables])
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def insert_rows(table: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """The table with ``rows`` appended; nothing is checked or merged."""
    new = table.sparkSession.createDataFrame(list(rows), table.schema)
    return table.unionByName(new)


def update_rows(table: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """The table with ``assignments`` applied to every row matching ``where``.

    A null predicate counts as no match.  The result must be written as a new
    version, never over the table being read.
    """
    hit = F.coalesce(where, F.lit(False))
    return table.withColumns({c: F.when(hit, v.cast(table.schema[c].dataType)).otherwise(F.col(c))
                              for c, v in assignments.items()})


def archive_raw(spark: SparkSession, archive_dir: str, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Archive raw loads partitioned by table and UTC load date; re-archiving a date replaces it.

    ``tables`` maps a table name to its rows and their load-time column.  Each
    table is written under ``<archive_dir>/<table>/load_date=<date>`` with
    dynamic partition overwrite, so archiving the same rows again rewrites
    their dates instead of adding copies.  Rows are clustered by load date
    before the write, and large dates are split over several tasks.  Returns
    the rows per table and load date.
    """
    parts = []
    for name, (df, loaded_at) in tables.items():
        path = f"{archive_dir.rstrip('/')}/{name}"
        dated = df.withColumn("load_date", utc_date(loaded_at))
        (dated.hint("rebalance", "load_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(path))
        parts.append(dated.groupBy("load_date").agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "load_date", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def truncate(wh: Warehouse, layer: str, name: str) -> DataFrame:
    """Empty a table keeping its schema: the new current version has no rows."""
    current = wh.read(layer, name)
    wh.write(current.where(F.lit(False)), layer, name)
    return wh.read(layer, name, columns=current.columns)


def register_views(wh: Warehouse, layer: str, tables: Iterable[str], prefix: str = "") -> list[str]:
    """Register the current version of each table as a temporary view ``<prefix><name>``."""
    names = []
    for t in tables:
        wh.read(layer, t).createOrReplaceTempView(f"{prefix}{t}")
        names.append(f"{prefix}{t}")
    return names
