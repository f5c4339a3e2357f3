"""The raw source tables of the order business, read by logical name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight tables of the order business that staging copies every day.
SOURCE_TABLES = (
    "regions", "nations", "customers", "suppliers", "parts", "partsupp",
    "order_headers", "order_lines",
)

# Change feeds of the three master tables.
FEED_TABLES = ("customer_edits", "supplier_edits", "partsupp_edits")

RAW_TABLES = SOURCE_TABLES + FEED_TABLES

# Natural key of every raw table.
NATURAL_KEYS = {
    "regions": ("r_regionkey",),
    "nations": ("n_nationkey",),
    "customers": ("c_custkey",),
    "suppliers": ("s_suppkey",),
    "parts": ("p_partkey",),
    "partsupp": ("ps_partkey", "ps_suppkey"),
    "order_headers": ("o_orderkey",),
    "order_lines": ("l_orderkey", "l_linenumber"),
    "customer_edits": ("edit_id",),
    "supplier_edits": ("edit_id",),
    "partsupp_edits": ("edit_id",),
}


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                **options: str) -> DataFrame:
    """Full scan of one raw table by its logical name.

    ``source_dir`` holds one dataset per table, ``<name>.<fmt>``; Parquet is
    the default and any Spark data source format with its options works.
    """
    if name not in RAW_TABLES:
        raise ValueError(f"unknown source table {name!r}")
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.format(fmt).options(**options).load(path)


class Source:
    """The raw tables under one directory, read lazily by name; ``edited`` tables take the place of theirs."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 edited: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(edited or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name, self.fmt)
        return self._cache[name]
