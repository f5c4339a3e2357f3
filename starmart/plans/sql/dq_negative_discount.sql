-- uses marts_cte
with line_groups as (
    select l_orderkey, l_partkey, l_suppkey,
           cast(round(sum(l_extendedprice * l_discount), 2) as decimal(18,2)) as discount_price
    from order_lines
    where l_shipdate between date '1990-01-01' and date '2000-12-30'
      and l_commitdate between date '1990-01-01' and date '2000-12-30'
      and l_receiptdate between date '1990-01-01' and date '2000-12-30'
    group by l_orderkey, l_partkey, l_suppkey, l_linenumber, l_shipdate, l_commitdate, l_receiptdate,
             l_returnflag, l_shipmode, l_extendedprice, l_quantity
),
offers as (
    select p.p_partkey, ps.ps_suppkey
    from parts p join partsupp ps on p.p_partkey = ps.ps_partkey
    join suppliers s on ps.ps_suppkey = s.s_suppkey
    join nations n on s.s_nationkey = n.n_nationkey
    join regions r on n.n_regionkey = r.r_regionkey
)
select 'fct_sales_summary' as source_table, total_discount_value from fct_sales_summary where total_discount_value < 0
union all
select 'fct_order_lineitem', g.discount_price
from line_groups g
join order_headers o on g.l_orderkey = o.o_orderkey and o.o_orderdate between date '1990-01-01' and date '2000-12-30'
join offers f on f.p_partkey = g.l_partkey and f.ps_suppkey = g.l_suppkey
where g.discount_price < 0
