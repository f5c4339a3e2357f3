"""Type-2 history of the customer, supplier and product dimensions over daily runs.

Run ``k`` is at ``first_run + k days``.  At each run the dimension is rebuilt
from its master table as the change feed left it at that instant
(``operators.changefeed``), and the history is updated with the type-2 rules
of ``operators.scd2``.  A span of runs is applied in one pass: the state of
every key at every run where it may have changed is derived from the feed,
and the versions follow from consecutive states.  Applying the runs one at a
time gives the same history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.timeutil import to_utc, wall_clock_of
from starmart.operators import changefeed as cf
from starmart.operators import scd2
from starmart.plans.dimensions import geography

FIRST_RUN = "2024-12-16T00:00:00Z"
RUNS = 106

CUSTOMER_PAYLOAD = ["c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment"]
SUPPLIER_PAYLOAD = ["s_name", "s_address", "s_nationkey", "s_phone", "s_acctbal"]
OFFER_PAYLOAD = ["ps_availqty", "ps_supplycost"]


@dataclass(frozen=True)
class HistorySpec:
    """How one dimension is versioned."""

    name: str
    key: str
    tracked: tuple[str, ...]
    columns: tuple[str, ...]


CUSTOMER = HistorySpec(
    "dim_customer", "sk_customer_key",
    ("cust_name", "cust_address", "cust_phone", "cust_country", "region", "market_segment"),
    ("sk_customer_key", "nk_customer_key", "cust_name", "cust_address", "cust_country", "region", "cust_phone",
     "account_balance", "market_segment", "created_at", "updated_at"),
)
SUPPLIER = HistorySpec(
    "dim_supplier", "sk_supplier_key",
    ("supp_name", "supp_address", "supp_phone", "supp_country", "region"),
    ("sk_supplier_key", "nk_supplier_key", "supp_name", "supp_address", "supp_country", "region", "supp_phone",
     "account_balance", "created_at", "updated_at"),
)
PRODUCT = HistorySpec(
    "dim_product", "sk_part_key",
    ("part_name", "part_manufacturer", "part_brand", "part_type", "part_size", "part_container", "supply_cost",
     "retail_price"),
    ("sk_part_key", "sk_supplier_key", "nk_part_key", "part_name", "part_manufacturer", "part_brand", "part_type",
     "part_size", "part_container", "available_qty", "retail_price", "supply_cost"),
)


def run_times(first_run: datetime | str = FIRST_RUN, runs: int = RUNS) -> list[datetime]:
    s = to_utc(first_run)
    return [s + timedelta(days=k) for k in range(runs)]


def _with_run_ts(states: DataFrame, first_run) -> DataFrame:
    return states.where(F.col("present")).withColumn("run_ts", cf.run_instant(F.col("run"), first_run))


def _audit(ts: str = "run_ts"):
    wc = wall_clock_of(ts)
    return [wc.alias("created_at"), wc.alias("updated_at")]


def customer_states(customers: DataFrame, edits: DataFrame, nations: DataFrame, regions: DataFrame,
                    first_run=FIRST_RUN, runs: int = RUNS) -> DataFrame:
    """Customer dimension rows at every run where a customer may have changed, with ``run``/``run_ts``."""
    st = cf.states_by_run(customers, edits.drop("c_comment") if "c_comment" in edits.columns else edits,
                          ["c_custkey"], CUSTOMER_PAYLOAD, first_run, runs, keep=["c_comment"])
    geo = geography(nations, regions)
    return _with_run_ts(st, first_run).join(geo, F.col("c_nationkey") == F.col("n_nationkey")).select(
        surrogate_key("c_custkey").alias("sk_customer_key"), F.col("c_custkey").alias("nk_customer_key"),
        F.col("c_name").alias("cust_name"), F.col("c_address").alias("cust_address"),
        F.col("n_name").alias("cust_country"), F.col("r_name").alias("region"), F.col("c_phone").alias("cust_phone"),
        F.col("c_acctbal").alias("account_balance"), F.col("c_mktsegment").alias("market_segment"),
        *_audit(), "run", "run_ts")


def supplier_states(suppliers: DataFrame, edits: DataFrame, nations: DataFrame, regions: DataFrame,
                    first_run=FIRST_RUN, runs: int = RUNS) -> DataFrame:
    """Supplier dimension rows at every run where a supplier may have changed."""
    st = cf.states_by_run(suppliers, edits, ["s_suppkey"], SUPPLIER_PAYLOAD, first_run, runs, keep=["s_comment"])
    geo = geography(nations, regions)
    return _with_run_ts(st, first_run).join(geo, F.col("s_nationkey") == F.col("n_nationkey")).select(
        surrogate_key("s_suppkey").alias("sk_supplier_key"), F.col("s_suppkey").alias("nk_supplier_key"),
        F.col("s_name").alias("supp_name"), F.col("s_address").alias("supp_address"),
        F.col("n_name").alias("supp_country"), F.col("r_name").alias("region"), F.col("s_phone").alias("supp_phone"),
        F.col("s_acctbal").alias("account_balance"), *_audit(), "run", "run_ts")


def product_states(parts: DataFrame, partsupp: DataFrame, partsupp_edits: DataFrame, suppliers: DataFrame,
                   supplier_edits: DataFrame, nations: DataFrame, regions: DataFrame,
                   first_run=FIRST_RUN, runs: int = RUNS) -> DataFrame:
    """Product dimension rows at every run where an offer or its supplier may have changed.

    An offer is in the dimension at a run when it exists then, its part
    exists and its supplier is in the supplier dimension then.  Offer states
    and supplier presence are carried forward per offer over the runs where
    either changed (at most one row per run and offer).
    """
    keys = ["ps_partkey", "ps_suppkey"]
    offers = cf.states_by_run(partsupp, partsupp_edits, keys, OFFER_PAYLOAD, first_run, runs, keep=["ps_comment"])
    offer_rows = offers.select(*keys, "run", F.struct(F.col("present"), *[F.col(c) for c in OFFER_PAYLOAD]).alias("o"))
    sup = cf.states_by_run(suppliers, supplier_edits, ["s_suppkey"], SUPPLIER_PAYLOAD, first_run, runs,
                           keep=["s_comment"])
    geo = geography(nations, regions).select("n_nationkey")
    sup_present = sup.join(geo, F.col("s_nationkey") == F.col("n_nationkey"), "left").select(
        "s_suppkey", "run", (F.col("present") & F.col("n_nationkey").isNotNull()).alias("s_in"))
    offer_keys = offers.select(*keys).distinct()
    sup_per_offer = offer_keys.join(sup_present, F.col("ps_suppkey") == F.col("s_suppkey")).select(
        *keys, "run", "s_in")
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    both = offer_rows.join(sup_per_offer, [*keys, "run"], "full_outer").select(
        *keys, "run", F.last("o", ignorenulls=True).over(w).alias("o"),
        F.last("s_in", ignorenulls=True).over(w).alias("s_in"))
    present = both.where(F.col("o.present") & F.coalesce(F.col("s_in"), F.lit(False)))
    p = parts.distinct()
    return present.join(p, F.col("ps_partkey") == F.col("p_partkey")).select(
        surrogate_key("p_partkey", "ps_suppkey").alias("sk_part_key"),
        surrogate_key("ps_suppkey").alias("sk_supplier_key"),
        F.col("p_partkey").alias("nk_part_key"), F.col("p_name").alias("part_name"),
        F.col("p_mfgr").alias("part_manufacturer"), F.col("p_brand").alias("part_brand"),
        F.col("p_type").alias("part_type"), F.col("p_size").alias("part_size"),
        F.col("p_container").alias("part_container"), F.col("o.ps_availqty").alias("available_qty"),
        F.col("p_retailprice").alias("retail_price"), F.col("o.ps_supplycost").alias("supply_cost"),
        "run", cf.run_instant(F.col("run"), first_run).alias("run_ts"))


def apply_runs(states: DataFrame, spec: HistorySpec, history: DataFrame | None, first: int, last: int
               ) -> DataFrame:
    """History after runs ``first..last`` (inclusive), given the history before them."""
    span = states.where(F.col("run").between(first, last)).select(*spec.columns, "run_ts")
    new_history, _ = scd2.replay(span, spec.key, spec.tracked, "run_ts", history)
    return new_history.select(*spec.columns, *scd2.HISTORY_COLUMNS)


def changes_of_runs(states: DataFrame, spec: HistorySpec, history: DataFrame | None, first: int, last: int) -> DataFrame:
    """What runs ``first..last`` add to the history before them: opened versions and ends."""
    span = states.where(F.col("run").between(first, last)).select(*spec.columns, "run_ts")
    return scd2.span_changes(span, spec.key, spec.tracked, history)


def changes_between(changes: DataFrame, first_run, first: int, last: int) -> DataFrame:
    """Those of ``changes_of_runs`` that the runs ``first..last`` made."""
    made_at = F.coalesce("valid_from", "valid_to")
    return changes.where(made_at.between(cf.run_instant(F.lit(first), first_run), cf.run_instant(F.lit(last), first_run)))


def counts_after_runs(history: DataFrame, key: str, first_run, first: int, last: int, prefix: str) -> DataFrame:
    """Versions and open versions after each run ``first..last`` of a history.

    Every key seen has exactly one open version after any run, so open counts
    are the keys whose first version started by then; version counts are the
    versions started by then.
    """
    run_of = cf.run_index(F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND"), first_run)
    started = history.select(F.col(key).alias("_k"), run_of.alias("run"))
    first_seen = started.groupBy("_k").agg(F.min("run").alias("run"))
    per_run = started.groupBy("run").agg(F.count("*").alias("v")).join(
        first_seen.groupBy("run").agg(F.count("*").alias("o")), "run", "full_outer")
    from pyspark.sql import Window
    w = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    # One row per run: this window spans only the number of runs.
    all_runs = history.sparkSession.range(0, last + 1).select(F.col("id").cast("int").alias("run"))
    cum = all_runs.join(per_run, "run", "left").select(
        "run", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("v"), F.sum(F.coalesce("o", F.lit(0))).over(w).alias("o"))
    return cum.where(F.col("run").between(first, last)).select(
        "run", F.col("v").cast("bigint").alias(f"{prefix}_versions"), F.col("o").cast("bigint").alias(f"{prefix}_open"))

