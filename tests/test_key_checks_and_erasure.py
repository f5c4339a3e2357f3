"""Key checks that follow the loads, and the erasure of deleted customers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.erasure import older_versions
from starmart.plans.sql import sql_text
from starmart.sources.layers import Warehouse
from tests.compare import assert_same_rows, duck


def test_checks_day_by_day_equal_full_checks(spark, sf0001, tmp_path):
    for until in ("1995-03-01", "1995-03-02", "1995-03-02", "1998-01-01", None, None):
        got = jobs.daily_key_checks(spark, sf0001, until, str(tmp_path))
        if until:
            assert str(got.agg(F.max("load_date")).first()[0]) <= until
    assert_same_rows(got, duck(sf0001), sql_text("daily_key_checks"))


def test_erased_values_are_nowhere_in_the_warehouse(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    before = jobs.snapshot_customer(spark, sf0001)
    got = jobs.customer_erasure(spark, sf0001, warehouse_dir=root).cache()
    kept = {r.c_custkey for r in jobs.customer_state_as_of(spark, sf0001).collect()}
    gone = {r.nk_customer_key for r in before.collect()} - kept
    assert gone and {r.nk_customer_key for r in got.where("erased").collect()} == gone
    periods = ["sk_customer_key", "region", "market_segment", "valid_from", "valid_to"]
    assert got.select(periods).exceptAll(before.select(periods)).isEmpty() and got.count() == before.count()
    same = ["sk_customer_key", "valid_from", "cust_name", "cust_address", "cust_phone"]
    others = before.where(~F.col("nk_customer_key").isin(*gone))
    assert got.where("not erased").select(same).exceptAll(others.select(same)).isEmpty()
    # Every Parquet file left under the warehouse, old versions included, is free of the erased addresses.
    addresses = {r.cust_address for r in before.where(F.col("nk_customer_key").isin(*gone)).collect()}
    addresses -= {r.cust_address for r in others.collect()}
    assert addresses
    for file in (tmp_path / "wh").rglob("*.parquet"):
        if "_checkpoints" not in file.parts:
            rows = spark.read.parquet(str(file))
            for c in {"cust_address", "c_address"} & set(rows.columns):
                assert rows.where(F.col(c).isin(*addresses)).isEmpty(), file
    wh = Warehouse(spark, root)
    assert older_versions(wh) == []
    again = jobs.customer_erasure(spark, sf0001, warehouse_dir=root)
    assert again.exceptAll(got).isEmpty() and again.count() == got.count()
