-- uses latest_cte
with v as (
    select cast(year(o_orderdate) as integer) as order_year, o_totalprice,
           row_number() over (partition by year(o_orderdate) order by o_totalprice) as pos,
           count(*) over (partition by year(o_orderdate)) as n
    from latest_headers where o_orderdate is not null
)
select order_year, n as orders, min(o_totalprice) as min_total,
       max(o_totalprice) filter (where pos = greatest(ceil(0.5 * n), 1)) as p50,
       max(o_totalprice) filter (where pos = greatest(ceil(0.9 * n), 1)) as p90,
       max(o_totalprice) filter (where pos = greatest(ceil(0.99 * n), 1)) as p99,
       max(o_totalprice) as max_total
from v group by order_year, n
