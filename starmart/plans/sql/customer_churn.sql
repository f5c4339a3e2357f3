-- uses latest_cte
with d as (select * from latest_headers where o_orderdate > date '1900-01-01'),
per as (
    select o_custkey, count(*) as orders, min(o_orderdate) as first_order, max(o_orderdate) as last_order,
           cast((select max(o_orderdate) from d) - max(o_orderdate) as integer) as days_since_last
    from d group by 1 having count(*) >= 2
)
select o_custkey, orders, first_order, last_order,
       (last_order - first_order)::double / (orders - 1) as mean_gap_days, days_since_last
from per where days_since_last > 2.0 * ((last_order - first_order)::double / (orders - 1))
