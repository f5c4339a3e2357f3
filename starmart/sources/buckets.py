"""Stored tables whose merges rewrite only what they touch.

Rows are kept in buckets by a hash of their key.  A small record, written
anew by each merge, names the current folder of every bucket and carries the
job's progress (such as its watermark).  A merge writes the buckets that its
rows fall into to a new folder and then the record, so readers and restarts see
either all of a merge or nothing of it.  Many small buckets mean that less is
rewritten; a bucket should still fill a file or more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.layers import Warehouse

BUCKET = "_bucket"

#: Session setting for the number of buckets of new tables; thousands suit tables of many terabytes.
BUCKETS_CONF, BUCKETS = "spark.starmart.merge.buckets", 16


class BucketedTable:
    """``layer.name`` in ``buckets`` buckets by ``keys``; the number is fixed by the first merge."""

    def __init__(self, wh: Warehouse, layer: str, name: str, keys: Sequence[str], buckets: int | None = None):
        self.wh, self.keys = wh, list(keys)
        self.dir = f"{wh.table_dir(layer, name)}/buckets"
        self.marker = f"buckets_{layer}_{name}"
        self.buckets = self._record().get("buckets", buckets or int(wh.spark.conf.get(BUCKETS_CONF, str(BUCKETS))))
        self._written: list[str] = []

    def _record(self) -> dict:
        return self.wh.read_marker(self.marker) or {}

    @property
    def progress(self) -> dict:
        """What the last merge stored beside its rows."""
        return self._record().get("progress", {})

    def folders(self) -> dict[int, str]:
        """The current folder of each bucket that has rows."""
        return {int(b): path for b, path in self._record().get("folders", {}).items()}

    def bucket_of(self, keys: Sequence[str] | None = None) -> Column:
        return F.pmod(F.xxhash64(*(keys or self.keys)), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, keys: Sequence[str] | None = None) -> list[int]:
        """The buckets that the keys of ``rows`` fall into; at most ``buckets`` numbers reach the driver."""
        return sorted(r[0] for r in rows.select(self.bucket_of(keys)).distinct().collect())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The rows of all or some buckets, or ``None`` where there are none."""
        paths = [p for b, p in sorted(self.folders().items()) if buckets is None or b in set(buckets)]
        return self.wh.spark.read.parquet(*[f"{self.dir}/{p}" for p in paths]) if paths else None

    def replace(self, buckets: Sequence[int], rows: DataFrame, progress: dict | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets``; the other buckets stay as they are.

        A table without any row keeps one empty folder, so that its columns stay known.
        """
        taken = [int(n[1:]) for n in self.wh.fs.list_names(self.dir) if n[1:].isdigit()]
        folder = f"w{max(taken, default=0) + 1:08d}"
        path = f"{self.dir}/{folder}"
        (rows.withColumn(BUCKET, self.bucket_of()).hint("rebalance", BUCKET)
         .write.mode("errorifexists").option("compression", "zstd").partitionBy(BUCKET).parquet(path))
        written = {int(n.split("=")[1]): f"{folder}/{n}" for n in self.wh.fs.list_names(path) if n.startswith(f"{BUCKET}=")}
        self._written += written.values()
        kept = {b: p for b, p in self.folders().items() if b not in set(buckets)}
        folders = kept | written
        if not folders:
            rows.limit(0).write.mode("errorifexists").parquet(f"{path}/empty")
            folders = {-1: f"{folder}/empty"}
        elif len(folders) > 1:
            folders.pop(-1, None)
        self.wh.write_marker(self.marker, {"buckets": self.buckets, "folders": folders,
                                           "progress": self.progress if progress is None else progress})

    def release_all_superseded(self) -> int:
        """Remove the buckets' folders that this object wrote and later replaced; returns how many."""
        current = set(self.folders().values())
        old = [p for p in self._written if p not in current]
        self._written = [p for p in self._written if p in current]
        return sum(self.wh.fs.remove_tree(f"{self.dir}/{p}") for p in old)
