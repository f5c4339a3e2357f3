-- uses latest_cte
select l_shipdate, upper(trim(l_shipmode)) as ship_mode, count(*) as lines,
       cast(sum(l_extendedprice * (1 - l_discount)) as decimal(28,4)) as net_revenue
from latest_lines group by 1, 2
