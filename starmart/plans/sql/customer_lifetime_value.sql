-- uses latest_cte
select o_custkey, count(*) as orders, min(o_orderdate) as first_order, max(o_orderdate) as last_order,
       cast(sum(o_totalprice) as decimal(22,2)) as total_billed,
       sum(o_totalprice)::double / count(*) as avg_order
from latest_headers group by o_custkey
