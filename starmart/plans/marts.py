"""The star schema built from one set of staged source tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.calendar import CALENDAR_END, CALENDAR_START, dim_date
from starmart.plans import dimensions as dims
from starmart.plans import facts


@dataclass
class StagedTables:
    """The eight staged tables the marts read."""

    regions: DataFrame
    nations: DataFrame
    customers: DataFrame
    suppliers: DataFrame
    parts: DataFrame
    partsupp: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame

    @classmethod
    def from_source(cls, source) -> StagedTables:
        return cls(**{n: source.table(n) for n in cls.__dataclass_fields__})


@dataclass
class Marts:
    """Lazily built dimensions and facts for one run time."""

    spark: SparkSession
    staged: StagedTables
    run_ts: datetime | str
    calendar_start: date | str = CALENDAR_START
    calendar_end: date | str = CALENDAR_END
    _memo: dict = field(default_factory=dict)

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def dim_customer(self) -> DataFrame:
        s = self.staged
        return self._get("dim_customer", lambda: dims.dim_customer(s.customers, s.nations, s.regions, self.run_ts))

    @property
    def dim_supplier(self) -> DataFrame:
        s = self.staged
        return self._get("dim_supplier", lambda: dims.dim_supplier(s.suppliers, s.nations, s.regions, self.run_ts))

    @property
    def offers(self) -> DataFrame:
        s = self.staged
        return self._get("offers", lambda: dims.product_offers(s.parts, s.partsupp, self.dim_supplier))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dims.with_audit_columns(
            self.offers.drop("ps_suppkey"), self.run_ts))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.spark, self.calendar_start, self.calendar_end))

    @property
    def fct_sales_summary(self) -> DataFrame:
        s = self.staged
        return self._get("fct_sales_summary", lambda: facts.fct_sales_summary(
            s.order_headers, s.order_lines, s.partsupp, self.dim_customer, self.run_ts,
            self.calendar_start, self.calendar_end))

    @property
    def fct_order_lineitem(self) -> DataFrame:
        s = self.staged
        return self._get("fct_order_lineitem", lambda: facts.fct_order_lineitem(
            s.order_headers, s.order_lines, self.offers, self.run_ts, "part_supplier",
            self.calendar_start, self.calendar_end))

    @property
    def fct_order_lineitem_by_part(self) -> DataFrame:
        s = self.staged
        return self._get("fct_order_lineitem_by_part", lambda: facts.fct_order_lineitem(
            s.order_headers, s.order_lines, self.offers, self.run_ts, "part",
            self.calendar_start, self.calendar_end))

    def all(self) -> dict[str, DataFrame]:
        """The six marts, dimensions first."""
        return {
            "dim_customer": self.dim_customer,
            "dim_supplier": self.dim_supplier,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "fct_sales_summary": self.fct_sales_summary,
            "fct_order_lineitem": self.fct_order_lineitem,
        }


# Facts are stored partitioned by the year of their order date.
PARTITIONED_MARTS = ("fct_sales_summary", "fct_order_lineitem")
