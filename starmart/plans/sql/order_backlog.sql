-- uses latest_cte
with per_order as (
    select l_orderkey, count(*) as n_lines, count(*) filter (where upper(l_linestatus) = 'F') as n_shipped
    from latest_lines group by 1
)
select date_trunc('month', h.o_orderdate)::date as order_month, upper(h.o_orderstatus) as o_orderstatus, count(*) as orders,
       cast(sum(h.o_totalprice) as decimal(22,2)) as billed,
       cast(coalesce(sum(p.n_lines), 0) as bigint) as lines,
       cast(coalesce(sum(p.n_shipped), 0) as bigint) as lines_shipped
from latest_headers h left join per_order p on h.o_orderkey = p.l_orderkey
where upper(h.o_orderstatus) in ('O', 'P') and h.o_orderdate is not null
group by 1, 2
