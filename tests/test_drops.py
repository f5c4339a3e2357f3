"""Staging that follows file drops."""

from __future__ import annotations

import pytest

from starmart.plans.drops import SyncedTable
from starmart.sources.layers import Warehouse


def test_staging_equals_its_drops_after_each_sync(spark, tmp_path, monkeypatch):
    source, wh = str(tmp_path / "source" / "things"), Warehouse(spark, str(tmp_path / "wh"))
    table, drops = SyncedTable(wh, "things"), {}

    def drop(name, values):
        drops[name] = values
        spark.createDataFrame([(v,) for v in values], "v int").write.mode("overwrite").parquet(f"{source}/{name}")

    def rows():
        return sorted(r.v for r in table.read().collect())

    drop("day=1", [1, 1, 2]), drop("day=2", [3]), drop("day=3", [4, 5])
    assert table.sync(source) == 6 and rows() == [1, 1, 2, 3, 4, 5] and table.read().columns == ["v"]
    assert table.sync(source) == 0
    drop("day=2", [7, 8]), drop("day=4", [9])
    with monkeypatch.context() as stopped:  # a stop after the copy and before the record
        stopped.setattr(Warehouse, "write_marker", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.sync(source)
    assert rows() == [1, 1, 2, 3, 4, 5]
    assert table.sync(source) == 3 and rows() == [1, 1, 2, 4, 5, 7, 8, 9]
    for gone in ("day=1", "day=2", "day=3", "day=4"):  # withdrawn by the source
        (tmp_path / "source" / "things" / gone).rename(tmp_path / gone)
        if gone == "day=1":
            assert table.sync(source) == 0 and rows() == [4, 5, 7, 8, 9]
    assert table.sync(source) == 0 and rows() == []
    drop("day=1", [6])
    assert table.sync(source) == 1 and rows() == [6]
