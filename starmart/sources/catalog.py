"""Stored tables published by name in the session's catalog.

Each table of a warehouse becomes ``<layer>.<name>``, a catalog view of its
current version.  Replacing the view is one change of the catalog, so a query
sees a table complete, as it was before a refresh or as it is after.  With a
shared catalog every session can query the names; with Spark's in-memory one
the sessions of the same application can.
"""

from __future__ import annotations

from collections.abc import Iterable

from starmart.operators.scd2 import MERGED_SQL
from starmart.sources.history_log import HistoryLog
from starmart.sources.layers import Warehouse


def publish(wh: Warehouse, tables: Iterable[tuple[str, str]], prefix: str = "") -> list[str]:
    """Point ``<prefix><layer>.<name>`` at the current version of each ``(layer, name)``.

    A query that started before keeps reading the older version, so remove
    superseded versions only once such queries have ended.
    """
    names = []
    for layer, name in tables:
        history = HistoryLog(wh, name).path() if layer == "snapshots" else None
        path = history or wh.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {wh.root}")
        columns = ", ".join(f"`{c}`" for c in wh.spark.read.parquet(path).columns)
        rows = f"({MERGED_SQL.format(log=f'parquet.`{path}`')})" if history else f"parquet.`{path}`"
        wh.spark.sql(f"create database if not exists `{prefix}{layer}`")
        wh.spark.sql(f"create or replace view `{prefix}{layer}`.`{name}` as select {columns} from {rows}")
        names.append(f"{prefix}{layer}.{name}")
    return names
