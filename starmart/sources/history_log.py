"""Stored type-2 histories that only grow.

A run appends the versions that it opens and the ends of those that it closes
(``operators.scd2``); nothing written before is touched, so a daily run writes
in proportion to what changed.  Each run's rows lie in a folder of their own.
A small record, written anew by each append, names the appended folders and
carries the job's progress: readers and restarts see all of an append or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import scd2
from starmart.sources.layers import Warehouse


class HistoryLog:
    """The history ``name`` in the ``snapshots`` layer."""

    def __init__(self, wh: Warehouse, name: str):
        self.wh = wh
        self.dir = f"{wh.table_dir('snapshots', name)}/appends"
        self.marker = f"history_{name}"

    def _record(self) -> dict:
        return self.wh.read_marker(self.marker) or {}

    @property
    def progress(self) -> dict:
        """What the last append stored beside its rows."""
        return self._record().get("progress", {})

    def path(self) -> str | None:
        """One path pattern for the rows of all appends, or ``None`` before the first."""
        folders = self._record().get("folders")
        return f"{self.dir}/{{{','.join(folders)}}}/run=*" if folders else None

    def rows(self) -> DataFrame | None:
        """Opened versions and ends as they were appended."""
        path = self.path()
        return self.wh.spark.read.parquet(path) if path else None

    def read(self) -> DataFrame | None:
        """Every version with its ``valid_to``, or ``None`` before the first run."""
        rows = self.rows()
        return None if rows is None else scd2.merged(rows)

    def _write(self, rows: DataFrame) -> list[str]:
        taken = [int(n[1:]) for n in self.wh.fs.list_names(self.dir) if n[1:].isdigit()]
        folder = f"a{max(taken, default=0) + 1:08d}"
        path = f"{self.dir}/{folder}"
        (rows.withColumn("run", F.unix_micros(F.coalesce("valid_from", "valid_to"))).hint("rebalance", "run")
         .write.mode("errorifexists").partitionBy("run").parquet(path))
        self.wh.appended.setdefault(self.dir, []).append(folder)
        return [folder] if any(n.startswith("run=") for n in self.wh.fs.list_names(path)) else []

    def append(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Add the rows of one or more runs, as ``scd2.run_changes`` or ``scd2.span_changes`` give them."""
        self._commit(self._record().get("folders", []) + self._write(rows), rows, progress)

    def replace(self, history: DataFrame, progress: dict | None = None) -> None:
        """Start over from whole versions, for example once old ones have been archived."""
        self._commit(self._write(history), history, progress)

    def _commit(self, folders: list[str], rows: DataFrame, progress: dict | None) -> None:
        if not folders:  # one file without rows keeps the columns known
            folder = f"a{len(self.wh.fs.list_names(self.dir)) + 1:08d}"
            rows.limit(0).write.mode("errorifexists").parquet(f"{self.dir}/{folder}/run=0")
            self.wh.appended.setdefault(self.dir, []).append(folder)
            folders = [folder]
        self.wh.write_marker(self.marker, {"folders": folders,
                                           "progress": self.progress if progress is None else progress})

    def unused(self) -> list[str]:
        """Appended folders that a later ``replace`` has made obsolete, and those of appends that never ended."""
        current = set(self._record().get("folders", []))
        return [f"{self.dir}/{n}" for n in self.wh.fs.list_names(self.dir) if n not in current]

    def release_superseded(self) -> int:
        """Remove the unused folders that this run's warehouse object wrote; returns how many."""
        own = {f"{self.dir}/{n}" for n in self.wh.appended.get(self.dir, [])}
        return sum(self.wh.fs.remove_tree(path) for path in self.unused() if path in own)
