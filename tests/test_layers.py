"""Versioned warehouse tables: replace-when-complete and removal of a run's own versions only."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from starmart.sources.layers import Warehouse


def test_versions_and_release(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    earlier = Warehouse(spark, root)
    earlier.write(spark.range(3), "staging", "t")
    run = Warehouse(spark, root)
    run.write(spark.range(5), "staging", "t")
    run.write(spark.range(7), "staging", "t")
    assert run.versions("staging", "t") == [1, 2, 3]
    assert run.read("staging", "t").count() == 7
    # The run removes its own superseded version 2, never the earlier run's version 1.
    assert run.release_superseded("staging", "t") == 1
    assert run.versions("staging", "t") == [1, 3]
    assert run.read("staging", "t").count() == 7


def test_failed_write_leaves_current_version(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.write(spark.range(4), "final", "t")
    bad = spark.range(10).selectExpr("assert_true(id < 5) as x")
    try:
        wh.write(bad, "final", "t")
    except Exception:
        pass
    assert wh.read("final", "t").count() == 4


def test_markers_and_properties_keep_history(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.write_marker("m", {"watermark": 1})
    wh.write_marker("m", {"watermark": 2})
    assert wh.read_marker("m") == {"watermark": 2}
    wh.write(spark.range(1), "final", "t")
    wh.set_properties("final", "t", {"a": 1})
    wh.set_properties("final", "t", {"a": 2})
    assert wh.properties("final", "t") == {"a": 2}


def test_hashed_keys_take_little_more_than_their_bytes_on_disk(spark, tmp_path):
    """A hash of 16 bytes is stored as 32 hex digits."""
    rows = spark.range(0, 100_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("k"))
    path = Warehouse(spark, str(tmp_path)).write(rows, "final", "t")
    assert sum(f.stat().st_size for f in Path(path).glob("*.parquet")) < 100_000 * 22
