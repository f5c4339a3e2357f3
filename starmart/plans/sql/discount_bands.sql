-- uses latest_cte
select cast(year(l_shipdate) as integer) as ship_year, cast(floor(l_discount * 100) as integer) as discount_pct,
       count(*) as lines, cast(sum(l_quantity) as decimal(22,2)) as units,
       cast(sum(l_extendedprice * (1 - l_discount)) as decimal(28,4)) as net_revenue
from latest_lines group by 1, 2
