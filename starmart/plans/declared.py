"""Data-quality checks declared as a list, on any table and columns.

Checks on keys first find the failing keys from the key columns alone and store
them.  The checks of a table then share one pass over its rows, which need no
shuffle unless very many keys fail.  Failing rows are stored with the names of the checks they fail,
in ``quarantine.<table>``; the report counts them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.parallel import run_all
from starmart.sources.layers import Warehouse

#: Up to so many failing keys are sent to every task that looks for their rows.
SENT_KEYS = 1_000_000

KINDS = ("not_null", "unique", "primary_key", "foreign_key", "accepted_values")
REPORT_SCHEMA = "check_name string, table_name string, column_names string, failing_rows bigint"


@dataclass(frozen=True)
class Check:
    """One check: its kind, table and columns, and what the kind needs besides.

    ``not_null`` fails on a null in any column; ``unique`` on values that
    another row has too, unless one is null; ``primary_key`` on either;
    ``foreign_key`` on values without a row in ``parent``, unless one is null;
    ``accepted_values`` on a value that is not null and not in ``values``.
    """

    kind: str
    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()
    values: tuple = ()

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown check {self.kind!r}")
        if self.kind == "foreign_key" and (not self.parent or len(self.parent_columns) != len(self.columns)):
            raise ValueError("foreign_key needs a parent and as many of its columns")
        if self.kind == "accepted_values" and len(self.columns) != 1:
            raise ValueError("accepted_values takes one column")

    @property
    def label(self) -> str:
        target = f"->{self.parent}({','.join(self.parent_columns)})" if self.kind == "foreign_key" else ""
        return f"{self.kind}({','.join(self.columns)}){target}"


DEFAULT_CHECKS = (
    Check("not_null", "order_headers", ("o_orderdate",)),
    Check("not_null", "customers", ("c_phone",)),
    Check("unique", "fct_sales_summary", ("dd_order_key",)),
    Check("primary_key", "order_lines", ("l_orderkey", "l_linenumber")),
    Check("primary_key", "partsupp", ("ps_partkey", "ps_suppkey")),
    Check("foreign_key", "order_headers", ("o_custkey",), "customers", ("c_custkey",)),
    Check("foreign_key", "order_lines", ("l_partkey", "l_suppkey"), "partsupp", ("ps_partkey", "ps_suppkey")),
    Check("accepted_values", "customer_edits", ("op",), values=("I", "U", "D")),
)


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _marked(rows: DataFrame, keys: DataFrame, columns: Sequence[str], flag: str) -> DataFrame:
    """``rows`` with ``flag`` true where ``keys`` (distinct, in the columns' order) has their values."""
    names = [f"{flag}_{i}" for i in range(len(columns))]
    found = keys.toDF(*names).withColumn(flag, F.lit(True))
    match = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(columns, names)])
    return rows.join(found, match, "left").drop(*names).withColumn(flag, F.coalesce(flag, F.lit(False)))


def failing_rows(table: Callable[[str], DataFrame], name: str, checks: Sequence[Check],
                 keep: Callable[[DataFrame, int], DataFrame] = lambda keys, number: keys) -> DataFrame:
    """The rows of ``name`` that fail any of its checks, with the checks' labels in ``failed_checks``.

    ``keep`` may store the failing keys, numbered from 0, and return them read back.
    """
    source = table(name)
    rows, flags = source, {}

    def mark(key: tuple, keys: DataFrame, columns: Sequence[str]) -> Column:
        nonlocal rows
        if key not in flags:
            flags[key], keys = f"_found_{len(flags)}", keep(keys, len(flags))
            rows = _marked(rows, keys, columns, flags[key])
        return F.col(flags[key])

    fails = []
    for check in checks:
        cols = list(check.columns)
        empty = _any([F.col(c).isNull() for c in cols])
        if check.kind == "not_null":
            failed = empty
        elif check.kind == "accepted_values":
            failed = ~empty & ~F.col(cols[0]).isin(list(check.values))
        elif check.kind == "foreign_key":
            names = [f"_parent_{i}" for i in range(len(cols))]
            parents = table(check.parent).select(*check.parent_columns).distinct().toDF(*names)
            match = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(cols, names)])
            missing = source.where(~empty).select(*cols).distinct().join(parents, match, "left_anti")
            failed = mark((check.parent, check.parent_columns, check.columns), missing, cols)
        else:
            repeated = source.where(~empty).groupBy(*cols).count().where("count > 1").select(*cols)
            failed = mark(tuple(sorted(cols)), repeated.select(*sorted(cols)), sorted(cols))
            failed = failed | empty if check.kind == "primary_key" else failed
        fails.append(F.when(failed, F.lit(check.label)))
    return (rows.withColumn("failed_checks", F.array_compact(F.array(*fails))).where(F.size("failed_checks") > 0)
            .select(*source.columns, "failed_checks"))


def run_declared(wh: Warehouse, table: Callable[[str], DataFrame], checks: Sequence[Check] = DEFAULT_CHECKS) -> DataFrame:
    """Run the checks, store the failing rows and return one report row per check."""
    by_table: dict[str, list[Check]] = {}
    for check in dict.fromkeys(checks):
        by_table.setdefault(check.table, []).append(check)

    def one(name: str) -> list[tuple]:
        def keep(keys: DataFrame, number: int) -> DataFrame:
            stored = wh.replace(keys, "failing_keys", f"{name}_{number}")
            return F.broadcast(stored) if stored.count() <= SENT_KEYS else stored

        wh.write(failing_rows(table, name, by_table[name], keep), "quarantine", name)
        counts = wh.read("quarantine", name).select(F.explode("failed_checks").alias("label")).groupBy("label").count()
        found = {r.label: r["count"] for r in counts.collect()}  # one row per check
        return [(c.kind, name, ",".join(c.columns), found.get(c.label, 0)) for c in by_table[name]]

    rows = [row for report in run_all([lambda n=n: one(n) for n in by_table]) for row in report]
    return wh.replace(wh.spark.createDataFrame(rows, REPORT_SCHEMA), "audit", "declared_checks")
