"""Staging kept equal to file drops by copying only what is new or changed.

A source table is a folder of drops: files, or folders of files, named in
letters, digits and ``-_.=``.  A sync lists the files' sizes and times, copies
the drops that differ from the last sync in one write, and then stores a small
record that names the copy holding each drop.  Readers and restarts see all of
a sync or nothing of it.  A drop that changed or went keeps no row in what is
read; a copy without any current drop is no longer read at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.plans.parallel import run_all
from starmart.sources.layers import Warehouse


def _drop_of(path: Column, folder: str) -> Column:
    """The name just below ``folder`` in a file's path."""
    below = F.substring_index(path, f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    return F.substring_index(below, "/", 1)


def find_drops(spark: SparkSession, folder: str) -> dict[str, int]:
    """A signature per drop, which changes with its files' names, sizes and times; no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .where(~F.col("path").rlike("/[_.][^/]*$")))
    drops = files.groupBy(_drop_of(F.col("path"), folder).alias("drop")).agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("signature"))
    return {r.drop: r.signature for r in drops.collect()}


class SyncedTable:
    """One staging table that follows the drops of its source."""

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.dir, self.marker = wh, f"{wh.table_dir('staging', name)}/copies", f"drops_{name}"

    def sync(self, folder: str) -> int:
        """Make the table equal to the drops in ``folder``; returns the rows copied."""
        record = self.wh.read_marker(self.marker) or {"drops": {}, "stale": {}}
        known, found = record["drops"], find_drops(self.wh.spark, folder)
        outdated = {d: copy for d, (signature, copy) in known.items() if found.get(d) != signature}
        changed = sorted(d for d in found if d not in known or d in outdated)
        if not changed and not outdated:
            return 0
        drops, copied = {d: v for d, v in known.items() if d not in outdated}, 0
        if changed:
            copy = f"c{len(self.wh.fs.list_names(self.dir)) + 1:08d}"
            rows = self.wh.spark.read.parquet(*[f"{folder.rstrip('/')}/{d}" for d in changed])
            count = Observation()
            (rows.select("*", _drop_of(F.col("_metadata.file_path"), folder).alias("_drop"), F.lit(copy).alias("_copy"))
             .observe(count, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{self.dir}/{copy}"))
            copied = count.get["rows"]
            drops |= {d: [found[d], copy] for d in changed}
        stale = {c: list(ds) for c, ds in record["stale"].items()}
        for d, copy in outdated.items():
            stale.setdefault(copy, []).append(d)
        self.wh.write_marker(self.marker, {"drops": drops, "stale": stale})
        return copied

    def read(self) -> DataFrame | None:
        """The rows of all current drops, or ``None`` before the first sync."""
        record = self.wh.read_marker(self.marker)
        if not record:
            return None
        current = sorted({copy for _, copy in record["drops"].values()})
        rows = self.wh.spark.read.parquet(*[f"{self.dir}/{c}" for c in current or list(record["stale"])[:1]])
        for copy, drops in record["stale"].items():
            if copy in current or not current:
                rows = rows.where((F.col("_copy") != copy) | ~F.col("_drop").isin(drops))
        return rows.drop("_drop", "_copy")


def sync_staging(wh: Warehouse, folders: dict[str, str]) -> DataFrame:
    """Sync each table with its folder of drops; rows copied and rows in staging afterwards, per table."""
    def one(name: str) -> tuple:
        table = SyncedTable(wh, name)
        return name, table.sync(folders[name]), table.read().count()

    rows = run_all([lambda n=n: one(n) for n in folders])
    return wh.spark.createDataFrame(rows, "table_name string, rows_copied bigint, row_count bigint")
