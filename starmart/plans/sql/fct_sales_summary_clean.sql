-- uses latest_cte
with dim_customer as (
    select distinct md5(cast(c.c_custkey as varchar)) as sk_customer_key, c.c_custkey as nk_customer_key
    from (select distinct * from customers) c
    join nations n on c.c_nationkey = n.n_nationkey
    join regions r on n.n_regionkey = r.r_regionkey
),
agg as (
    select l.l_orderkey, o.o_totalprice, sum(l.l_quantity) as qty,
           sum(l.l_extendedprice * l.l_discount) as disc,
           sum(l.l_extendedprice * (1 - l.l_discount) * l.l_tax) as tax,
           sum(ps.ps_supplycost * l.l_quantity) as cost
    from latest_lines l
    join latest_headers o on l.l_orderkey = o.o_orderkey
    join (select distinct * from partsupp) ps on l.l_partkey = ps.ps_partkey and l.l_suppkey = ps.ps_suppkey
    group by 1, 2
)
select md5(cast(o.o_orderkey as varchar) || '-' || cast(o.o_custkey as varchar)) as sk_sales_summary,
       o.o_orderkey as dd_order_key, d.sk_customer_key, o.o_orderdate as order_date,
       o.o_orderstatus as order_status,
       cast(round(a.qty, 0) as decimal(18,0)) as total_order_qty,
       cast(round(a.disc, 2) as decimal(18,2)) as total_discount_value,
       cast(round(a.tax, 2) as decimal(18,2)) as total_tax_value,
       a.o_totalprice as revenue,
       cast(round(a.cost, 2) as decimal(18,2)) as cogs,
       cast(round(a.o_totalprice - a.cost, 2) as decimal(18,2)) as gross_profit,
       case when a.o_totalprice = 0 or a.cost is null then null else
         cast(cast(sign(cast((a.o_totalprice - a.cost) * 10000 as hugeint))
              * ((abs(cast((a.o_totalprice - a.cost) * 10000 as hugeint)) * 200
                  + cast(a.o_totalprice * 100 as hugeint))
                 // (2 * cast(a.o_totalprice * 100 as hugeint))) as decimal(38,0)) / 100 as decimal(18,2))
       end as profit_margin_percentage
from latest_headers o
join agg a on o.o_orderkey = a.l_orderkey
join dim_customer d on o.o_custkey = d.nk_customer_key
where o.o_orderdate between date '1990-01-01' and date '2000-12-30'
