"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that write
put their tables under a new folder of the warehouse root (see
``starmart.sources.layers.default_root``) and return what they produced, read
back from storage where the job's point is the write.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import facts, kpis
from starmart.plans.marts import PARTITIONED_MARTS, Marts, StagedTables
from starmart.sources.layers import Warehouse, fresh_root
from starmart.sources.raw import Source


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def marts_for(spark: SparkSession, source_dir: str, run_ts: datetime | str | None = None) -> Marts:
    staged = StagedTables.from_source(Source(spark, source_dir))
    return Marts(spark, staged, run_ts or now_utc())


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str,
             warehouse_dir: str | None = None) -> DataFrame:
    """Write a mart as a new version in its layer and return it read back."""
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    if name in PARTITIONED_MARTS:
        wh.write(facts.with_order_year(df), layer, name, partition_by=["order_year"])
        return wh.read(layer, name, columns=df.columns)
    return wh.replace(df, layer, name)


# -- dimensions and facts ----------------------------------------------------

def dim_customer(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Customer dimension, written to the final layer."""
    return _publish(spark, marts_for(spark, source_dir, run_ts).dim_customer, "final", "dim_customer", warehouse_dir)


def dim_supplier(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Supplier dimension, written to the final layer."""
    return _publish(spark, marts_for(spark, source_dir, run_ts).dim_supplier, "final", "dim_supplier", warehouse_dir)


def dim_product(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Product dimension (one row per offer of a part), written to the final layer."""
    return _publish(spark, marts_for(spark, source_dir, run_ts).dim_product, "final", "dim_product", warehouse_dir)


def dim_date(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """The calendar dimension, 1990-01-01 up to 2000-12-31 exclusive."""
    return marts_for(spark, source_dir, run_ts).dim_date


def fct_sales_summary(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Order fact, written to the final layer partitioned by order year."""
    m = marts_for(spark, source_dir, run_ts)
    return _publish(spark, m.fct_sales_summary, "final", "fct_sales_summary", warehouse_dir)


def fct_order_lineitem(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Order-line fact at one row per line and its own offer, written partitioned by order year."""
    m = marts_for(spark, source_dir, run_ts)
    return _publish(spark, m.fct_order_lineitem, "final", "fct_order_lineitem", warehouse_dir)


def fct_order_lineitem_by_part(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Order-line fact repeated once per offer of the line's part."""
    return marts_for(spark, source_dir, run_ts).fct_order_lineitem_by_part


# -- KPIs --------------------------------------------------------------------

def kpi_profitability(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Revenue, cost, gross profit and margin by customer region and order year."""
    m = marts_for(spark, source_dir, run_ts)
    return kpis.profitability(m.fct_sales_summary, m.dim_customer)


def kpi_sales_performance(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Orders, units and revenue per day, month and year of order date."""
    return kpis.sales_performance(marts_for(spark, source_dir, run_ts).fct_sales_summary)


def kpi_fulfillment_rate(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Share of fulfilled orders per order month."""
    return kpis.fulfillment_rate(marts_for(spark, source_dir, run_ts).fct_sales_summary)


def kpi_customer_segments(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Customers, orders and revenue per market segment and region."""
    m = marts_for(spark, source_dir, run_ts)
    return kpis.customer_segments(m.fct_sales_summary, m.dim_customer)


def revenue_yoy(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    m = marts_for(spark, source_dir, run_ts)
    return kpis.revenue_yoy(m.fct_sales_summary, m.dim_date)


def weekly_sales_iso(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Revenue and orders per ISO week with the change from the week before."""
    return kpis.weekly_sales_iso(marts_for(spark, source_dir, run_ts).fct_sales_summary)


def regional_sales_cube(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Revenue and orders by region, nation and year with every subtotal."""
    m = marts_for(spark, source_dir, run_ts)
    return kpis.regional_sales_cube(m.fct_sales_summary, m.dim_customer)


# -- latest versions and the clean order fact --------------------------------

def _latest(spark: SparkSession, source_dir: str):
    from starmart.operators.latest import latest_headers, latest_lines
    src = Source(spark, source_dir)
    return src, latest_headers(src.order_headers), latest_lines(src.order_lines)


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact over latest headers and lines, distinct offers and customers."""
    from starmart.plans import dimensions as dims
    src, heads, lines = _latest(spark, source_dir)
    cust = dims.customer_rows(src.customers.distinct(), src.nations, src.regions)
    return facts.sales_summary_rows(heads, lines, src.partsupp.distinct(), cust)


def fct_sales_summary_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact measures over the latest version of each order and line, copies removed."""
    return clean_sales(spark, source_dir)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue customers of each region, ties kept."""
    from starmart.plans import dimensions as dims
    src = Source(spark, source_dir)
    cust = dims.customer_rows(src.customers, src.nations, src.regions)
    return kpis.top_customers(clean_sales(spark, source_dir), cust)


def supplier_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery rate of each supplier."""
    from starmart.plans import orders
    return orders.supplier_on_time(_latest(spark, source_dir)[2])


def ship_mode_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transit days per ship mode and ship year."""
    from starmart.plans import orders
    return orders.ship_mode_lead_time(_latest(spark, source_dir)[2])


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines received after their committed date, with days late."""
    from starmart.plans import orders
    return orders.late_shipments(_latest(spark, source_dir)[2])


def return_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of returned lines per part type."""
    from starmart.plans import orders
    src, _, lines = _latest(spark, source_dir)
    return orders.return_rate_by_type(lines, src.parts)


def supplier_share_of_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier concentration per part."""
    from starmart.plans import orders
    return orders.supplier_share_of_part(_latest(spark, source_dir)[2])


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, cost of units, on-time delivery and returns per supplier."""
    from starmart.plans import orders
    src, _, lines = _latest(spark, source_dir)
    return orders.supplier_scorecard(lines, src.partsupp)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order, order count and billed total per customer."""
    from starmart.plans import orders
    return orders.customer_lifetime_value(_latest(spark, source_dir)[1])


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per ordering customer."""
    from starmart.plans import orders
    return orders.customer_rfm(_latest(spark, source_dir)[1])


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer retention by first-order month."""
    from starmart.plans import orders
    return orders.cohort_retention(_latest(spark, source_dir)[1])


def running_revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running billed total of each customer across its orders in date order."""
    from starmart.plans import orders
    return orders.running_revenue_by_customer(_latest(spark, source_dir)[1])


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distribution of order totals per order year."""
    from starmart.plans import orders
    return orders.order_size_distribution(_latest(spark, source_dir)[1])


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order month."""
    from starmart.plans import orders
    return orders.approx_distinct_customers(Source(spark, source_dir).order_headers)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of order totals per order year."""
    from starmart.plans import orders
    return orders.approx_order_value_quantiles(_latest(spark, source_dir)[1])


def approx_top_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts on at least 1% of a ship year's lines."""
    from starmart.plans import orders
    return orders.approx_top_parts(_latest(spark, source_dir)[2])


def stratified_order_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 1% sample of orders within each order priority."""
    from starmart.plans import orders
    return orders.stratified_order_sample(_latest(spark, source_dir)[1])


def part_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of parts bought together in at least two orders."""
    from starmart.plans import orders
    return orders.part_pair_affinity(_latest(spark, source_dir)[2])


def stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of last year's demand covered by offered stock, per part."""
    from starmart.plans import orders
    src, _, lines = _latest(spark, source_dir)
    return orders.stock_cover(src.partsupp, lines)


def sourcing_plan(spark: SparkSession, source_dir: str, year: int = 2000) -> DataFrame:
    """A year's purchases: each part's demand covered from the suppliers' stock at the lowest cost."""
    from starmart.plans.purchasing import sourcing_plan as plan
    src, _, lines = _latest(spark, source_dir)
    return plan(lines, src.partsupp, year)


def supplier_cost_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of supply cost across the offers of each part."""
    from starmart.plans import orders
    return orders.supplier_cost_variance(Source(spark, source_dir).partsupp)


def part_profitability_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit of every sold part, ranked within its part type."""
    from starmart.plans import orders
    src, _, lines = _latest(spark, source_dir)
    return orders.part_profitability_rank(lines, src.partsupp, src.parts)


def line_header_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose billed total disagrees with their lines' charges."""
    from starmart.plans import orders
    _, heads, lines = _latest(spark, source_dir)
    return orders.line_header_reconciliation(heads, lines)


# -- change feeds and history -----------------------------------------------

def customer_state_as_of(spark: SparkSession, source_dir: str, at: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """The customer master as it stood at an instant, from the base table and its change feed."""
    from starmart.operators.changefeed import state_at
    from starmart.plans.history import CUSTOMER_PAYLOAD
    src = Source(spark, source_dir)
    return state_at(src.customers, src.customer_edits, ["c_custkey"], CUSTOMER_PAYLOAD, at, keep=["c_comment"])


def supplier_state_as_of(spark: SparkSession, source_dir: str, at: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """The supplier master as it stood at an instant, from the base table and its change feed."""
    from starmart.operators.changefeed import state_at
    from starmart.plans.history import SUPPLIER_PAYLOAD
    src = Source(spark, source_dir)
    return state_at(src.suppliers, src.supplier_edits, ["s_suppkey"], SUPPLIER_PAYLOAD, at, keep=["s_comment"])


def _history(spark: SparkSession, source_dir: str, dim: str, warehouse_dir=None, span: int = 106) -> DataFrame:
    from starmart.plans import catchup
    wh_dir = warehouse_dir or fresh_root(spark)
    catchup.catch_up(spark, source_dir, wh_dir, dims=(dim,), span=span)
    spec = catchup.SPECS[dim]
    from starmart.operators.scd2 import HISTORY_COLUMNS
    from starmart.sources.history_log import HistoryLog
    return HistoryLog(Warehouse(spark, wh_dir), catchup.snapshot_name(spec)).read().select(*spec.columns, *HISTORY_COLUMNS)


def snapshot_customer(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Type-2 history of the customer dimension over the daily runs of the change feed."""
    return _history(spark, source_dir, "customer", warehouse_dir)


def snapshot_supplier(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Type-2 history of the supplier dimension over the daily runs of the change feed."""
    return _history(spark, source_dir, "supplier", warehouse_dir)


def snapshot_product(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Type-2 history of the product dimension over the daily runs of the change feeds."""
    return _history(spark, source_dir, "product", warehouse_dir)


def refresh_catchup(spark: SparkSession, source_dir: str, warehouse_dir=None, span: int = 15) -> DataFrame:
    """Replay the daily history runs in order and report the history sizes after each run."""
    from starmart.plans import catchup
    return catchup.catch_up(spark, source_dir, warehouse_dir or fresh_root(spark), span=span)


def scd2_changes(spark: SparkSession, source_dir: str, first_run: str = "2024-12-16T00:00:00Z",
                 incoming_at: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Classify customer keys as new, changed, unchanged or absent between the first run's
    open versions and a dimension built from the change feed at a later instant."""
    from starmart.operators import scd2
    from starmart.operators.changefeed import state_at
    from starmart.plans import dimensions as dims
    from starmart.plans.history import CUSTOMER, CUSTOMER_PAYLOAD
    src = Source(spark, source_dir)

    def dim_at(ts):
        st = state_at(src.customers, src.customer_edits, ["c_custkey"], CUSTOMER_PAYLOAD, ts, keep=["c_comment"])
        return dims.dim_customer(st, src.nations, src.regions, ts)

    history = scd2.initial(dim_at(first_run), CUSTOMER.key, first_run)
    open_versions = history.where(F.col("valid_to").isNull())
    return scd2.changes(open_versions, dim_at(incoming_at), CUSTOMER.key, CUSTOMER.tracked, "nk_customer_key")


def history_as_of(spark: SparkSession, source_dir: str, at: str = "2025-02-01T12:00:00Z",
                  warehouse_dir=None) -> DataFrame:
    """The customer dimension as its type-2 history shows it at an instant."""
    from starmart.operators import scd2
    h = snapshot_customer(spark, source_dir, warehouse_dir)
    return scd2.as_of(h, at).select(
        "sk_customer_key", "nk_customer_key", "cust_name", "cust_address", "cust_country", "region", "cust_phone",
        "market_segment", "account_balance", "valid_from")


def snapshot_archive(spark: SparkSession, source_dir: str, cutoff: str = "2025-02-01T00:00:00Z",
                     warehouse_dir=None) -> DataFrame:
    """Move closed customer versions that ended by a cutoff into the archive; return them."""
    from starmart.operators import scd2
    from starmart.sources.history_log import HistoryLog
    wh_dir = warehouse_dir or fresh_root(spark)
    wh = Warehouse(spark, wh_dir)
    h = snapshot_customer(spark, source_dir, wh_dir)
    archived, live = scd2.split_archive(h, cutoff)
    # The live history starts over without them; the archive only ever grows.
    previous = wh.read("archive", "dim_customer_snapshot") if wh.exists("archive", "dim_customer_snapshot") else None
    wh.write(archived if previous is None else previous.unionByName(archived).distinct(), "archive",
             "dim_customer_snapshot")
    HistoryLog(wh, "dim_customer_snapshot").replace(live)
    return wh.read("archive", "dim_customer_snapshot").select("sk_customer_key", "valid_from", "valid_to")


def customer_erasure(spark: SparkSession, source_dir: str, at: str = "2025-04-01T00:00:00Z", warehouse_dir=None) -> DataFrame:
    """Erase customers deleted at the source by ``at`` from staging, dimension and history; every version, flagged."""
    from starmart.plans import catchup
    from starmart.plans.erasure import erase_customers
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    src = Source(spark, source_dir)
    if not wh.exists("staging", "customers"):
        wh.write(src.customers, "staging", "customers")
    if not wh.exists("final", "dim_customer"):
        wh.write(marts_for(spark, source_dir, at).dim_customer, "final", "dim_customer")
    catchup.catch_up(spark, source_dir, wh, dims=("customer",), span=106)
    return erase_customers(wh, customer_state_as_of(spark, source_dir, at).select("c_custkey")).select(
        "sk_customer_key", "nk_customer_key", "cust_name", "cust_address", "cust_phone", "cust_country", "region",
        "market_segment", "valid_from", "valid_to", "erased")


# -- loads -------------------------------------------------------------------

def staging_load(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Full reload of the eight source tables into staging, one report row per table."""
    from starmart.plans.loads import load_staging
    from starmart.sources.raw import SOURCE_TABLES
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    return load_staging(wh, Source(spark, source_dir), SOURCE_TABLES)


def source_clone(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Writable copies of the eleven raw tables in the source layer."""
    from starmart.plans.loads import clone_sources
    from starmart.sources.raw import RAW_TABLES
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    return clone_sources(wh, Source(spark, source_dir), RAW_TABLES)


# The customer that the manual history test inserts.
TEST_CUSTOMER = (900000000001, "TESTING NAME", "TESTING ADDRESS", 1, "12-345-678-9101", "500000.00", "RETAIL",
                 "TESTING COMMENT")


def source_insert(spark: SparkSession, source_dir: str, rows=None, warehouse_dir=None) -> DataFrame:
    """Append customer rows to the source customer table, written as a new version."""
    from decimal import Decimal
    from starmart.plans.loads import insert_rows
    rows = rows or [TEST_CUSTOMER]
    rows = [tuple(Decimal(v) if i == 5 and v is not None else v for i, v in enumerate(r)) for r in rows]
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    base = wh.read("source", "customers") if wh.exists("source", "customers") else Source(spark, source_dir).customers
    return wh.replace(insert_rows(base, rows), "source", "customers")


def source_update(spark: SparkSession, source_dir: str, where=None, assignments=None, warehouse_dir=None) -> DataFrame:
    """Set columns on source customer rows matching a predicate, written as a new version."""
    from starmart.plans.loads import update_rows
    where = where if where is not None else F.col("c_custkey") == 1001
    assignments = assignments or {"c_name": F.lit("TESTING UPDATE NAME")}
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    base = wh.read("source", "customers") if wh.exists("source", "customers") else Source(spark, source_dir).customers
    return wh.replace(update_rows(base, where, assignments), "source", "customers")


def raw_archive(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Archive raw order loads by table and load date; rows per table and date."""
    from starmart.plans.loads import archive_raw
    src = Source(spark, source_dir)
    root = warehouse_dir or fresh_root(spark)
    return archive_raw(spark, f"{root}/archive/raw", {
        "order_headers": (src.order_headers, "o_loaded_at"),
        "order_lines": (src.order_lines, "l_loaded_at"),
    })


def mart_materialize(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Write the six marts to the final layer (facts by order year); rows per table and year."""
    from starmart.plans.refresh import materialize
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    _, counts = materialize(wh, marts_for(spark, source_dir, run_ts))
    return counts


def warehouse_refresh(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """The whole daily job; rows per written table and layer."""
    from starmart.plans.refresh import refresh
    return refresh(Source(spark, source_dir), warehouse_dir or fresh_root(spark), run_ts or now_utc())


def refresh_impact(spark: SparkSession, source_dir: str, warehouse_dir=None,
                   run_times=("2024-12-16T00:00:00Z", "2024-12-17T00:00:00Z")) -> DataFrame:
    """Refresh, insert and rename a customer at the source, refresh again: rows changed per table."""
    from starmart.plans.refresh import refresh_impact as impact
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    source_insert(spark, source_dir, warehouse_dir=wh.root)
    edited = source_update(spark, source_dir, warehouse_dir=wh.root)
    return impact(wh, Source(spark, source_dir), Source(spark, source_dir, edited={"customers": edited}), run_times)


def mart_reconciliation(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Orders and units of each fact against the source, per order year."""
    from starmart.plans.restatement import reconcile
    _, heads, lines = _latest(spark, source_dir)
    m = marts_for(spark, source_dir, run_ts)
    return reconcile(heads, lines, {
        "fct_sales_summary": (m.fct_sales_summary, "total_order_qty"),
        "fct_order_lineitem": (m.fct_order_lineitem, "order_qty"),
        "fct_order_lineitem_by_part": (m.fct_order_lineitem_by_part, "order_qty")})


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each order month's reported orders, revenue and profit moved as late rows arrived."""
    from starmart.plans import dimensions as dims
    from starmart.plans.restatement import restated_months
    src = Source(spark, source_dir)
    customers = dims.customer_rows(src.customers.distinct(), src.nations, src.regions)
    return restated_months(src.order_headers, src.order_lines, src.partsupp.distinct(), customers)


# Lines and value of the order-line fact per year and region of the supplier.
SUPPLIER_REGION_SALES = """
select year(f.order_date) as order_year, s.region as supplier_region, count(*) as lines,
       cast(coalesce(sum(f.total_price), 0) as decimal(28,2)) as total_price
from final.fct_order_lineitem f
left join (select sk_supplier_key, max(region) as region from final.dim_supplier group by sk_supplier_key) s
  on f.sk_supplier_key = s.sk_supplier_key
group by 1, 2"""


def mart_publish(spark: SparkSession, source_dir: str, query: str = SUPPLIER_REGION_SALES, run_ts=None,
                 warehouse_dir=None) -> DataFrame:
    """Refresh the warehouse, publish its tables by name and answer SQL from a session of its own."""
    from starmart.plans.refresh import REFRESHED
    from starmart.sources.catalog import publish
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    warehouse_refresh(spark, source_dir, run_ts, wh.root)
    publish(wh, REFRESHED)
    return spark.newSession().sql(query)


# -- checks ------------------------------------------------------------------

def _written_marts(spark, source_dir, run_ts, warehouse_dir):
    from starmart.plans.refresh import materialize
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    written, _ = materialize(wh, marts_for(spark, source_dir, run_ts))
    return wh, written


def dq_report(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Run the 34 checks on the written marts; store and return the report."""
    from starmart.plans.checks import run_checks
    wh, written = _written_marts(spark, source_dir, run_ts, warehouse_dir)
    return wh.replace(run_checks(written), "audit", "dq_report")


def dq_negative_discount(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Fact rows with a negative discount amount, tagged with their fact."""
    from starmart.plans.checks import negative_discounts
    m = marts_for(spark, source_dir, run_ts)
    return negative_discounts(m.fct_sales_summary, m.fct_order_lineitem)


def dq_constraints(spark: SparkSession, source_dir: str, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Key constraints proved by the latest check run, attached to the mart tables' metadata."""
    from starmart.plans.checks import run_checks, validated_constraints
    wh, written = _written_marts(spark, source_dir, run_ts, warehouse_dir)
    report = wh.replace(run_checks(written), "audit", "dq_report")
    constraints = wh.replace(validated_constraints(report), "audit", "dq_constraints")
    by_table: dict[str, list] = {}
    for r in constraints.collect():
        by_table.setdefault(r.table_name, []).append(
            {"column": r.column_name, "type": r.constraint_type, "references": r.referenced})
    for table, items in by_table.items():
        wh.set_properties("final", table, {"constraints": items})
    return constraints


def declared_checks(spark: SparkSession, source_dir: str, checks=None, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Run a list of checks on raw tables and marts; keep the failing rows, report their number."""
    from starmart.plans.declared import DEFAULT_CHECKS, run_declared
    from starmart.sources.raw import RAW_TABLES
    src, marts = Source(spark, source_dir), marts_for(spark, source_dir, run_ts)
    wh, checks = Warehouse(spark, warehouse_dir or fresh_root(spark)), checks or DEFAULT_CHECKS
    # Marts are built and stored once, as their checks read them several times.
    named = {n for c in checks for n in (c.table, c.parent) if n and n not in RAW_TABLES}
    built = {n: wh.replace(getattr(marts, n), "checked", n) for n in sorted(named)}
    return run_declared(wh, lambda name: built[name] if name in built else src.table(name), checks)


def daily_key_checks(spark: SparkSession, source_dir: str, until=None, warehouse_dir=None) -> DataFrame:
    """Repeated keys and lines without an order in everything loaded so far, after each day's load."""
    from starmart.plans.key_checks import check_loads
    from starmart.sources.layers import ensure_checkpoint_dir
    src, wh = Source(spark, source_dir), Warehouse(spark, warehouse_dir or fresh_root(spark))
    ensure_checkpoint_dir(spark, wh.root)
    return check_loads(wh, src.order_headers, src.order_lines, until)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, nulls and exact distinct values of every column of every raw table."""
    from functools import reduce
    from starmart.plans.raw_quality import profile
    from starmart.sources.raw import RAW_TABLES
    src = Source(spark, source_dir)
    return reduce(DataFrame.unionByName, [profile(t, src.table(t)) for t in RAW_TABLES])


def source_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and conflicting versions per raw table against its natural key."""
    from functools import reduce
    from starmart.plans.raw_quality import duplicates
    from starmart.sources.raw import NATURAL_KEYS, RAW_TABLES
    src = Source(spark, source_dir)
    return reduce(DataFrame.unionByName, [duplicates(t, src.table(t), NATURAL_KEYS[t]) for t in RAW_TABLES])


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose reference to another raw table finds no parent, per relation."""
    from functools import reduce
    from starmart.plans.raw_quality import RELATIONS, orphans
    src = Source(spark, source_dir)
    return reduce(DataFrame.unionByName, [orphans(src.table(c), cc, src.table(p), pc) for c, cc, p, pc in RELATIONS])


def accepted_values_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside each coded column's allowed set in the raw tables."""
    from functools import reduce
    from starmart.plans.raw_quality import RAW_ACCEPTED, bad_values
    src = Source(spark, source_dir)
    return reduce(DataFrame.unionByName, [bad_values(t, src.table(t), c, v) for t, c, v in RAW_ACCEPTED])


def fact_drop_report(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Why each order missing from the order fact was dropped."""
    from starmart.plans.raw_quality import fact_drop_reasons
    m = marts_for(spark, source_dir, run_ts)
    s = m.staged
    return fact_drop_reasons(s.order_headers, s.order_lines, s.partsupp, m.dim_customer, m.fct_sales_summary)


def source_validation(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Validate raw order lines: failing rows with reasons go to quarantine, the rest to staging."""
    from starmart.plans.raw_quality import validate_lines
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    quarantine, passing = validate_lines(Source(spark, source_dir).order_lines)
    wh.write(passing, "staging", "order_lines_validated")
    return wh.replace(quarantine, "quarantine", "order_lines")


def mart_sql(spark: SparkSession, source_dir: str, query: str | None = None, run_ts=None, warehouse_dir=None) -> DataFrame:
    """Run analyst SQL over the finished marts, registered as temporary views under their names.

    The marts are the stored tables of ``warehouse_dir``; where it has none
    yet, they are built and stored first.  Without a query, lists each mart
    with its row count.
    """
    from starmart.plans.refresh import MART_ORDER
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    if all(wh.exists("final", name) for name in MART_ORDER):
        stored = {name: wh.read("final", name) for name in MART_ORDER}
    else:
        _, stored = _written_marts(spark, source_dir, run_ts, wh.root)
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    if query is None:
        query = " union all ".join(f"select '{n}' as table_name, count(*) as row_count from {n}" for n in stored)
    return spark.sql(query)


# -- incremental loads and streams --------------------------------------------

def order_header_upsert(spark: SparkSession, source_dir: str, warehouse_dir=None, span_days: int | None = None) -> DataFrame:
    """Merge order headers, batch by batch after the stored watermark, into the latest version per order."""
    from datetime import timedelta
    from starmart.operators.latest import HEADER_KEY, HEADER_ORDER
    from starmart.operators.upsert import incremental_upsert
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    return incremental_upsert(wh, Source(spark, source_dir).order_headers, "staging", "order_headers_latest",
                              HEADER_KEY, HEADER_ORDER, "o_loaded_at", timedelta(days=span_days) if span_days else None)


def order_line_upsert(spark: SparkSession, source_dir: str, warehouse_dir=None, span_days: int | None = None) -> DataFrame:
    """Merge order lines, batch by batch after the stored watermark, into the latest version per line."""
    from datetime import timedelta
    from starmart.operators.latest import LINE_KEY, LINE_ORDER
    from starmart.operators.upsert import incremental_upsert
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    return incremental_upsert(wh, Source(spark, source_dir).order_lines, "staging", "order_lines_latest",
                              LINE_KEY, LINE_ORDER, "l_loaded_at", timedelta(days=span_days) if span_days else None)


def incremental_sales_summary(spark: SparkSession, source_dir: str, warehouse_dir=None,
                              span_days: int | None = None) -> DataFrame:
    """Keep the deduplicated order fact current by recomputing only the orders each batch touches."""
    from datetime import timedelta
    from starmart.plans.incremental import refresh_sales
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    return refresh_sales(wh, Source(spark, source_dir), timedelta(days=span_days) if span_days else None)


def _stream_setup(spark, warehouse_dir, name):
    root = warehouse_dir or fresh_root(spark)
    return Warehouse(spark, root), f"{root}/_streams/{name}"


def stream_line_ingest(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Ingest order line file drops as a stream into the latest version of each line."""
    from starmart.streaming.ingest import ingest_lines
    wh, ckpt = _stream_setup(spark, warehouse_dir, "line_ingest")
    cols = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount",
            "l_tax", "l_shipdate", "l_loaded_at"]
    return ingest_lines(spark, source_dir, wh, ckpt).select(*cols)


def stream_header_ingest(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Ingest order header file drops as a stream into the latest version of each order."""
    from starmart.streaming.ingest import ingest_headers
    wh, ckpt = _stream_setup(spark, warehouse_dir, "header_ingest")
    cols = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_loaded_at"]
    return ingest_headers(spark, source_dir, wh, ckpt).select(*cols)


def stream_daily_revenue(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Daily shipped lines and net revenue per ship mode, kept current from the line stream."""
    from starmart.streaming.ingest import daily_revenue_stream
    wh, ckpt = _stream_setup(spark, warehouse_dir, "daily_revenue")
    return daily_revenue_stream(spark, source_dir, wh, ckpt)


def stream_order_status(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Live count of orders per current status from the header stream."""
    from starmart.streaming.ingest import order_status_stream
    wh, ckpt = _stream_setup(spark, warehouse_dir, "order_status")
    return order_status_stream(spark, source_dir, wh, ckpt)


def offer_cost_current(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Current stock and supply cost of every offer, kept from the offer change stream."""
    from starmart.streaming.ingest import offer_cost_stream
    wh, ckpt = _stream_setup(spark, warehouse_dir, "offer_cost")
    return offer_cost_stream(spark, source_dir, Source(spark, source_dir).partsupp, wh, ckpt)


def customer_history_event_time(spark: SparkSession, source_dir: str, warehouse_dir=None,
                                first_valid: str = "2024-12-16T00:00:00Z") -> DataFrame:
    """Event-time type-2 customer history kept from the customer change stream."""
    from starmart.streaming.ingest import customer_history_stream
    wh, ckpt = _stream_setup(spark, warehouse_dir, "customer_history")
    return customer_history_stream(spark, source_dir, Source(spark, source_dir).customers, wh, ckpt, first_valid)


# -- learned analyses --------------------------------------------------------

def customer_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Behavioural clusters of customers from recency, frequency and spend."""
    from starmart.plans.models import customer_clusters as clusters
    src, heads, _ = _latest(spark, source_dir)
    return clusters(heads, src.customers, k)


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a line is received late, predicted at shipping for held-out orders."""
    from starmart.plans.models import late_delivery
    _, heads, lines = _latest(spark, source_dir)
    return late_delivery(lines, heads)


def demand_forecast(spark: SparkSession, source_dir: str, start: str = "2001-01-01", horizon: int = 3) -> DataFrame:
    """Monthly units of every part for three months from ``start``, from the line history before it."""
    from starmart.plans.models import demand_forecast as forecast
    from starmart.operators.latest import latest_lines
    src = Source(spark, source_dir)
    return forecast(latest_lines(src.order_lines), src.parts, start, horizon)


# -- single operators of the warehouse ----------------------------------------

def staging_truncate(spark: SparkSession, source_dir: str, table: str = "customers", warehouse_dir=None) -> DataFrame:
    """Load a staging table, then empty it keeping its schema (as a new, empty version)."""
    from starmart.plans.loads import load_staging, truncate
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    load_staging(wh, Source(spark, source_dir), [table])
    return truncate(wh, "staging", table)


def staging_views(spark: SparkSession, source_dir: str, warehouse_dir=None) -> DataFrame:
    """Load staging and expose each staged table as a pass-through view; rows per view."""
    from starmart.plans.loads import load_staging, register_views
    from starmart.sources.raw import SOURCE_TABLES
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    load_staging(wh, Source(spark, source_dir), SOURCE_TABLES)
    names = register_views(wh, "staging", SOURCE_TABLES, prefix="stg_")
    return spark.sql(" union all ".join(f"select '{v}' as view_name, count(*) as row_count from {v}" for v in names))


def scd2_initial(spark: SparkSession, source_dir: str, run_ts: str = "2024-12-16T00:00:00Z") -> DataFrame:
    """First history run of the customer dimension: every row opens a version."""
    from starmart.operators import scd2
    from starmart.plans.history import CUSTOMER
    return scd2.initial(marts_for(spark, source_dir, run_ts).dim_customer, CUSTOMER.key, run_ts)


def scd2_apply(spark: SparkSession, source_dir: str, first_run: str = "2024-12-16T00:00:00Z",
               next_run: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """A second history run of the customer dimension, with the master as the change feed left it."""
    from starmart.operators import scd2
    from starmart.operators.changefeed import state_at
    from starmart.plans import dimensions as dims
    from starmart.plans.history import CUSTOMER, CUSTOMER_PAYLOAD
    src = Source(spark, source_dir)
    first = scd2.initial(dims.dim_customer(src.customers, src.nations, src.regions, first_run), CUSTOMER.key,
                         first_run)
    state = state_at(src.customers, src.customer_edits, ["c_custkey"], CUSTOMER_PAYLOAD, next_run, keep=["c_comment"])
    incoming = dims.dim_customer(state, src.nations, src.regions, next_run)
    return scd2.apply(first, incoming, CUSTOMER.key, CUSTOMER.tracked, next_run)


def _violations(spark, source_dir, run_ts, fn):
    m = marts_for(spark, source_dir, run_ts)
    return fn(m)


def dq_not_null(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Order-fact rows whose customer key is null."""
    from starmart.operators import quality as q
    return _violations(spark, source_dir, run_ts, lambda m: q.not_null(m.fct_sales_summary, "sk_customer_key"))


def dq_unique(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Customer surrogate keys that occur more than once in the customer dimension."""
    from starmart.operators import quality as q
    return _violations(spark, source_dir, run_ts, lambda m: q.unique(m.dim_customer, "sk_customer_key"))


def dq_primary_key(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Null or repeated line-fact keys."""
    from starmart.operators import quality as q
    return _violations(spark, source_dir, run_ts, lambda m: q.primary_key(m.fct_order_lineitem, ["sk_order_lineitem"]))


def dq_foreign_key(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Product rows whose supplier key has no row in the supplier dimension."""
    from starmart.operators import quality as q
    return _violations(spark, source_dir, run_ts, lambda m: q.foreign_key(
        m.dim_product, "sk_supplier_key", m.dim_supplier, "sk_supplier_key"))


def dq_accepted_values(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Ship modes of the line fact outside the allowed list, with their counts."""
    from starmart.operators import quality as q
    from starmart.plans.orders import SHIP_MODES
    return _violations(spark, source_dir, run_ts, lambda m: q.accepted_values(
        m.fct_order_lineitem, "ship_mode", SHIP_MODES))


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and partly filled orders per order month, with billed value and shipped lines."""
    from starmart.plans import orders
    _, heads, lines = _latest(spark, source_dir)
    return orders.order_backlog(heads, lines)


def discount_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and net revenue per whole-percent discount band and ship year."""
    from starmart.plans import orders
    return orders.discount_bands(_latest(spark, source_dir)[2])


# -- building blocks of the marts ---------------------------------------------

def source_scan(spark: SparkSession, source_dir: str, table: str = "order_lines") -> DataFrame:
    """A full scan of one raw table by its logical name."""
    from starmart.sources.raw import read_source
    return read_source(spark, source_dir, table)


def staging_full_refresh(spark: SparkSession, source_dir: str, table: str = "order_lines",
                         warehouse_dir=None) -> DataFrame:
    """Replace one staging table with a verbatim copy of its source and return the staged copy."""
    from starmart.plans.loads import load_staging
    wh = Warehouse(spark, warehouse_dir or fresh_root(spark))
    load_staging(wh, Source(spark, source_dir), [table], on_error="raise")
    return wh.read("staging", table)


def join_customer_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers flattened with their nation and region names."""
    from starmart.plans.dimensions import with_geography
    src = Source(spark, source_dir)
    return with_geography(src.customers, src.nations, src.regions, "c_nationkey")


def join_supplier_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers flattened with their nation and region names."""
    from starmart.plans.dimensions import with_geography
    src = Source(spark, source_dir)
    return with_geography(src.suppliers, src.nations, src.regions, "s_nationkey")


def join_part_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every part with each of its offers (one row per part and offer)."""
    src = Source(spark, source_dir)
    return src.parts.join(src.partsupp, F.col("p_partkey") == F.col("ps_partkey"))


def join_supply_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the supply cost of the offer of their own part and supplier."""
    src = Source(spark, source_dir)
    offers = src.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    return src.order_lines.join(offers, (F.col("l_partkey") == F.col("ps_partkey"))
                                & (F.col("l_suppkey") == F.col("ps_suppkey")))


def join_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the billed total and date of their order header."""
    src = Source(spark, source_dir)
    heads = src.order_headers.select("o_orderkey", "o_totalprice", "o_orderdate", "o_orderstatus")
    return src.order_lines.join(heads, F.col("l_orderkey") == F.col("o_orderkey"))


def join_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers dated inside the calendar (the order fact's date conformance)."""
    from starmart.functions.calendar import within_calendar
    return within_calendar(Source(spark, source_dir).order_headers, ["o_orderdate"])


def join_date_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose ship, commit and receipt dates all fall inside the calendar."""
    from starmart.functions.calendar import within_calendar
    return within_calendar(Source(spark, source_dir).order_lines, ["l_shipdate", "l_commitdate", "l_receiptdate"])


def join_product_by_part(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Collapsed order lines matched to every offer of their part (the fan-out join)."""
    from starmart.plans.facts import collapse_lines
    m = marts_for(spark, source_dir, run_ts)
    prod = m.offers.select("nk_part_key", "sk_part_key", "sk_supplier_key")
    return collapse_lines(m.staged.order_lines).join(prod, F.col("l_partkey") == F.col("nk_part_key"))


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order key and billed total: units, discount, tax, cost of goods, profit and margin."""
    src = Source(spark, source_dir)
    return facts.order_rollup(src.order_headers, src.order_lines, src.partsupp)


def line_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines grouped on their eleven descriptive columns with summed discount, tax and charge."""
    return facts.collapse_lines(Source(spark, source_dir).order_lines)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hashed keys of every offer: part, supplier and the pair."""
    from starmart.functions.keys import surrogate_key
    ps = Source(spark, source_dir).partsupp
    return ps.select("ps_partkey", "ps_suppkey", surrogate_key("ps_partkey").alias("part_key"),
                     surrogate_key("ps_suppkey").alias("supplier_key"),
                     surrogate_key("ps_partkey", "ps_suppkey").alias("offer_key"))


def customer_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers overdue against their own mean gap between orders."""
    from starmart.plans import orders
    return orders.customer_churn(_latest(spark, source_dir)[1])


def supplier_transit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly median transit days per supplier, to spot suppliers whose deliveries slip."""
    from starmart.plans import orders
    return orders.supplier_transit_trend(_latest(spark, source_dir)[2])


def offer_price_history(spark: SparkSession, source_dir: str, first_valid: str = "2024-12-16T00:00:00Z"
                        ) -> DataFrame:
    """Event-time history of each offer's supply cost from the offer change feed.

    A version opens when an offer appears or its cost changes (stock moves
    alone do not count) and ends at the next change of cost or at a delete.
    """
    from starmart.streaming.ingest import event_time_versions
    src = Source(spark, source_dir)
    return event_time_versions(src.partsupp, src.partsupp_edits.distinct(), first_valid,
                               keys=("ps_partkey", "ps_suppkey"), tracked=("ps_supplycost",))
