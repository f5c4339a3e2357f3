-- uses latest_cte
select o_orderkey, o_custkey, o_orderdate,
       row_number() over w as order_seq,
       cast(sum(o_totalprice) over w as decimal(22,2)) as cumulative_billed
from latest_headers where o_orderdate is not null
window w as (partition by o_custkey order by o_orderdate, o_orderkey rows between unbounded preceding and current row)
