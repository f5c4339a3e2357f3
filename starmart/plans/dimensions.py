"""Customer, supplier and product dimensions.

All joins are inner equi-joins, as in the warehouse model: a row whose nation
or region key does not resolve drops out, and copies in a source give copies
in the dimension.  Nations and regions are bounded reference tables (25 and 5
rows) and are broadcast; the large tables are left to the planner.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.timeutil import wall_clock


def geography(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Nation key with country and region names; bounded to the nation list."""
    return F.broadcast(
        nations.select("n_nationkey", "n_name", "n_regionkey")
        .join(F.broadcast(regions.select("r_regionkey", "r_name")),
              F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "n_name", "r_name")
    )


def with_geography(df: DataFrame, nations: DataFrame, regions: DataFrame, nation_key: str) -> DataFrame:
    """Flatten ``df`` -> nation -> region; adds ``n_name`` and ``r_name``."""
    geo = geography(nations, regions)
    return df.join(geo, df[nation_key] == geo["n_nationkey"]).drop("n_nationkey")


def with_audit_columns(df: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Add ``created_at`` and ``updated_at``: the build time as warehouse wall clock."""
    ts = wall_clock(run_ts)
    return df.withColumns({"created_at": ts, "updated_at": ts})


CUSTOMER_COLUMNS = [
    "sk_customer_key", "nk_customer_key", "cust_name", "cust_address", "cust_country", "region",
    "cust_phone", "account_balance", "market_segment",
]
SUPPLIER_COLUMNS = [
    "sk_supplier_key", "nk_supplier_key", "supp_name", "supp_address", "supp_country", "region",
    "supp_phone", "account_balance",
]
PRODUCT_COLUMNS = [
    "sk_part_key", "sk_supplier_key", "nk_part_key", "part_name", "part_manufacturer", "part_brand",
    "part_type", "part_size", "part_container", "available_qty", "retail_price", "supply_cost",
]
AUDIT_COLUMNS = ["created_at", "updated_at"]


def customer_rows(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Customer dimension columns without audit columns."""
    return with_geography(customers, nations, regions, "c_nationkey").select(
        surrogate_key("c_custkey").alias("sk_customer_key"),
        F.col("c_custkey").alias("nk_customer_key"),
        F.col("c_name").alias("cust_name"),
        F.col("c_address").alias("cust_address"),
        F.col("n_name").alias("cust_country"),
        F.col("r_name").alias("region"),
        F.col("c_phone").alias("cust_phone"),
        F.col("c_acctbal").alias("account_balance"),
        F.col("c_mktsegment").alias("market_segment"),
    )


def dim_customer(customers: DataFrame, nations: DataFrame, regions: DataFrame,
                 run_ts: datetime | str) -> DataFrame:
    """Customers with country, region, segment and a hashed surrogate key."""
    return with_audit_columns(customer_rows(customers, nations, regions), run_ts)


def supplier_rows(suppliers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    return with_geography(suppliers, nations, regions, "s_nationkey").select(
        surrogate_key("s_suppkey").alias("sk_supplier_key"),
        F.col("s_suppkey").alias("nk_supplier_key"),
        F.col("s_name").alias("supp_name"),
        F.col("s_address").alias("supp_address"),
        F.col("n_name").alias("supp_country"),
        F.col("r_name").alias("region"),
        F.col("s_phone").alias("supp_phone"),
        F.col("s_acctbal").alias("account_balance"),
    )


def dim_supplier(suppliers: DataFrame, nations: DataFrame, regions: DataFrame,
                 run_ts: datetime | str) -> DataFrame:
    """Suppliers with country, region and a hashed surrogate key."""
    return with_audit_columns(supplier_rows(suppliers, nations, regions), run_ts)


def product_offers(parts: DataFrame, partsupp: DataFrame, supplier_dim: DataFrame) -> DataFrame:
    """Each supplier's offer of each part, keeping ``ps_suppkey`` for fact joins.

    ``supplier_dim`` is a supplier dimension (``nk_supplier_key``,
    ``sk_supplier_key``); the join with it swaps the natural supplier key for
    its surrogate and drops offers of suppliers that are not in it.
    """
    sup = supplier_dim.select("nk_supplier_key", "sk_supplier_key")
    return (
        parts.join(partsupp, F.col("p_partkey") == F.col("ps_partkey"))
        .join(sup, F.col("ps_suppkey") == F.col("nk_supplier_key"))
        .select(
            surrogate_key("p_partkey", "ps_suppkey").alias("sk_part_key"),
            "sk_supplier_key",
            F.col("p_partkey").alias("nk_part_key"),
            F.col("p_name").alias("part_name"),
            F.col("p_mfgr").alias("part_manufacturer"),
            F.col("p_brand").alias("part_brand"),
            F.col("p_type").alias("part_type"),
            F.col("p_size").alias("part_size"),
            F.col("p_container").alias("part_container"),
            F.col("ps_availqty").alias("available_qty"),
            F.col("p_retailprice").alias("retail_price"),
            F.col("ps_supplycost").alias("supply_cost"),
            "ps_suppkey",
        )
    )


def dim_product(parts: DataFrame, partsupp: DataFrame, supplier_dim: DataFrame,
                run_ts: datetime | str) -> DataFrame:
    """Product dimension at the grain of a supplier's offer of a part."""
    return with_audit_columns(product_offers(parts, partsupp, supplier_dim).drop("ps_suppkey"), run_ts)
