"""Erasing the personal data of deleted customers from a warehouse.

The rows stay, with their keys, regions and periods, so facts still find their
customer; name, address and phone become null wherever the warehouse keeps
them.  Tables are rewritten, and the versions that this run itself wrote and
has replaced are removed.  Versions of earlier runs are never removed by the
library; ``older_versions`` lists those that remain, for whoever keeps the
warehouse to delete.  Spark's checkpoint folder is not part of the warehouse
and has to be cleaned on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.history_log import HistoryLog
from starmart.sources.layers import Warehouse

HISTORY = "dim_customer_snapshot"
_DIMENSION = ("nk_customer_key", ("cust_name", "cust_address", "cust_phone"))

#: Tables with personal data: the customer's key and the columns to erase.
PERSONAL = {
    ("staging", "customers"): ("c_custkey", ("c_name", "c_address", "c_phone")),
    ("source", "customers"): ("c_custkey", ("c_name", "c_address", "c_phone")),
    ("final", "dim_customer"): _DIMENSION,
    ("archive", HISTORY): _DIMENSION,
}


def _erased(rows: DataFrame, gone: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` null for the customers in ``gone``, and the flag ``erased``."""
    marked = rows.join(gone.select(F.col("customer").alias("_gone")), F.col(key) == F.col("_gone"), "left")
    hit = F.col("_gone").isNotNull()
    return marked.select(*[F.when(~hit, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns],
                         hit.alias("erased"))


def erase_customers(wh: Warehouse, existing: DataFrame) -> DataFrame:
    """Erase every customer of the history who is not in ``existing`` (``c_custkey``); return all versions, flagged."""
    log = HistoryLog(wh, HISTORY)
    gone = (log.read().select(F.col("nk_customer_key").alias("customer")).distinct()
            .join(existing, F.col("customer") == F.col("c_custkey"), "left_anti").checkpoint())
    for (layer, name), (key, columns) in PERSONAL.items():
        if wh.exists(layer, name):
            wh.write(_erased(wh.read(layer, name), gone, key, columns).drop("erased"), layer, name)
            wh.release_superseded(layer, name)
    log.replace(_erased(log.read(), gone, *_DIMENSION).drop("erased"))
    log.release_superseded()
    return _erased(log.read(), gone, *_DIMENSION)


def older_versions(wh: Warehouse) -> list[str]:
    """Folders of earlier runs that may still hold erased values."""
    tables = [f"{wh.table_dir(layer, name)}/v{v:08d}" for layer, name in PERSONAL for v in wh.versions(layer, name)[:-1]]
    return tables + HistoryLog(wh, HISTORY).unused()
