"""Warehouse layers on plain files, with safe replacement of tables.

A table is a directory of versions: ``<root>/<layer>/<name>/v<NNNNNNNN>``.
Each write goes to a new version directory and the table's current content is
the newest version whose write committed (Spark writes ``_SUCCESS`` only on
commit).  A reader therefore never sees a half-written table, a failed write
leaves the previous version current, and a table is never overwritten while
it is being read.  This gives Parquet the replace-when-complete behaviour that
``MERGE`` or ``CREATE OR REPLACE`` give in a transactional warehouse.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")

DEFAULT_ROOT_CONF = "spark.starmart.warehouse.dir"


def default_root(spark: SparkSession) -> str:
    """Shared folder for warehouse runs.

    ``spark.starmart.warehouse.dir`` if set, else ``starmart`` under the
    session's ``spark.sql.warehouse.dir``.  Spark puts that in the working
    folder if nobody sets it; where the cluster's file system is another than
    the local one, the user's home folder there is taken instead.
    """
    root = spark.conf.get(DEFAULT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    if warehouse.startswith("file:") and files.getScheme() != "file":
        warehouse = str(files.getHomeDirectory())
    return f"{warehouse}/starmart"


def fresh_root(spark: SparkSession, prefix: str = "run") -> str:
    """A new, unused warehouse folder under the default root."""
    return f"{default_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """The session's checkpoint folder; set under ``fallback_root`` only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{fallback_root.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


class FileSystem:
    """Listing, existence and small text files through Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def remove_tree(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.delete(p, True)) if fs.exists(p) else False

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_new_text(self, path: str, text: str) -> bool:
        """Write a small file under a new name: a temporary file renamed into place.

        Nothing is overwritten or deleted; returns ``False`` if ``path``
        already exists.
        """
        fs, p = self._path(path)
        if fs.exists(p):
            return False
        tmp = self._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(fs.rename(tmp, p))

    def read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class Warehouse:
    """Layers (``staging``, ``source``, ``final``, ``snapshots``...) of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        # Versions written through this object, per table: the only ones it may remove.
        self._written: dict[tuple[str, str], list[str]] = {}
        # Likewise the folders appended to histories, per history.
        self.appended: dict[str, list[str]] = {}

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        d = self.table_dir(layer, name)
        out = []
        for n in self.fs.list_names(d):
            m = _VERSION.match(n)
            if m and self.fs.exists(f"{d}/{n}/_SUCCESS"):
                out.append(int(m.group(1)))
        return out

    def current_path(self, layer: str, name: str) -> str | None:
        v = self.versions(layer, name)
        return f"{self.table_dir(layer, name)}/v{v[-1]:08d}" if v else None

    def current_version(self, layer: str, name: str) -> int | None:
        v = self.versions(layer, name)
        return v[-1] if v else None

    def read_version(self, layer: str, name: str, version: int, columns: list[str] | None = None) -> DataFrame:
        """A committed version of ``layer.name``; versions are immutable once written."""
        df = self.spark.read.parquet(f"{self.table_dir(layer, name)}/v{version:08d}")
        return df.select(*columns) if columns else df

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
              properties: dict | None = None) -> str:
        """Write ``df`` as the next version of ``layer.name`` and return its path.

        The new version becomes current only when its write has committed.
        """
        d = self.table_dir(layer, name)
        taken = [int(m.group(1)) for n in self.fs.list_names(d) if (m := _VERSION.match(n))]
        path = f"{d}/v{(max(taken) + 1 if taken else 1):08d}"
        # Hashed keys are hex text, which this codec halves.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.setdefault((layer, name), []).append(path)
        if properties:
            self._append_record(f"{path}/_properties", properties)
        return path

    def read(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """The current version of ``layer.name``; ``columns`` fixes the column order."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        df = self.spark.read.parquet(path)
        return df.select(*columns) if columns else df

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version and return the committed table read back."""
        self.write(df, layer, name, partition_by)
        return self.read(layer, name, columns=df.columns)

    def _append_record(self, folder: str, value: dict) -> None:
        """Add a numbered JSON record to ``folder``; the highest number is the current one."""
        while True:
            taken = [int(n[1:9]) for n in self.fs.list_names(folder) if re.match(r"^r\d{8}\.json$", n)]
            nxt = (max(taken) + 1) if taken else 1
            if self.fs.write_new_text(f"{folder}/r{nxt:08d}.json", json.dumps(value, sort_keys=True, default=str)):
                return

    def _latest_record(self, folder: str) -> dict | None:
        names = [n for n in self.fs.list_names(folder) if re.match(r"^r\d{8}\.json$", n)]
        if not names:
            return None
        text = self.fs.read_text(f"{folder}/{max(names)}")
        return json.loads(text) if text else None

    def release_superseded(self, layer: str, name: str) -> int:
        """Remove the versions of ``layer.name`` that this object wrote and that are no longer current.

        Versions written by other runs are never touched.  Call it once the
        run no longer reads its intermediate versions; returns how many were
        removed.
        """
        current = self.current_path(layer, name)
        removed = 0
        for path in self._written.get((layer, name), []):
            if path != current and self.fs.remove_tree(path):
                removed += 1
        self._written[(layer, name)] = [p for p in self._written.get((layer, name), []) if p == current]
        return removed

    def release_all_superseded(self) -> int:
        return sum(self.release_superseded(layer, name) for layer, name in list(self._written))

    def set_properties(self, layer: str, name: str, properties: dict) -> None:
        """Attach metadata (such as verified constraints) to the current version."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name}")
        self._append_record(f"{path}/_properties", properties)

    def properties(self, layer: str, name: str) -> dict:
        path = self.current_path(layer, name)
        return (self._latest_record(f"{path}/_properties") if path else None) or {}

    def write_marker(self, name: str, value: dict) -> None:
        """Store small job state (a watermark, the last completed run) as a new record."""
        self._append_record(f"{self.root}/_state/{name}", value)

    def read_marker(self, name: str) -> dict | None:
        return self._latest_record(f"{self.root}/_state/{name}")
