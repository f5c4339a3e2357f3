with g as (
    select l_orderkey, l_partkey, l_suppkey, l_linenumber, l_shipdate, l_commitdate, l_receiptdate, l_returnflag,
           l_shipmode, l_extendedprice, l_quantity,
           cast(round(sum(l_extendedprice * l_discount), 2) as decimal(18,2)) as discount_price,
           cast(round(sum(l_extendedprice * (1 - l_discount) * l_tax), 2) as decimal(18,2)) as tax_price,
           cast(round(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)), 2) as decimal(18,2)) as total_price
    from order_lines
    group by l_orderkey, l_partkey, l_suppkey, l_linenumber, l_shipdate, l_commitdate, l_receiptdate, l_returnflag,
             l_shipmode, l_extendedprice, l_quantity
),
dim_product as (
    select md5(cast(p.p_partkey as varchar) || '-' || cast(ps.ps_suppkey as varchar)) as sk_part_key,
           md5(cast(s.s_suppkey as varchar)) as sk_supplier_key, p.p_partkey as nk_part_key
    from parts p join partsupp ps on p.p_partkey = ps.ps_partkey
    join suppliers s on ps.ps_suppkey = s.s_suppkey
    join nations n on s.s_nationkey = n.n_nationkey join regions r on n.n_regionkey = r.r_regionkey
)
select md5(cast(g.l_orderkey as varchar) || '-' || f.sk_part_key || '-' || cast(g.l_linenumber as varchar)) as sk_order_lineitem,
       g.l_orderkey as dd_order_key, f.sk_part_key, f.sk_supplier_key, g.l_extendedprice as extended_price,
       g.l_quantity as order_qty, g.discount_price, g.tax_price, g.total_price, o.o_orderdate as order_date,
       g.l_shipdate as ship_date, g.l_commitdate as commit_date, g.l_receiptdate as receipt_date,
       o.o_orderstatus as order_status, g.l_returnflag as return_flag, g.l_shipmode as ship_mode
from g join order_headers o on g.l_orderkey = o.o_orderkey
join dim_product f on f.nk_part_key = g.l_partkey
where o.o_orderdate between date '1990-01-01' and date '2000-12-30'
  and g.l_shipdate between date '1990-01-01' and date '2000-12-30'
  and g.l_commitdate between date '1990-01-01' and date '2000-12-30'
  and g.l_receiptdate between date '1990-01-01' and date '2000-12-30'
