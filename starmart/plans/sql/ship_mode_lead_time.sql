-- uses latest_cte
select upper(trim(l_shipmode)) as ship_mode, cast(year(l_shipdate) as integer) as ship_year,
       count(*) as lines, avg((l_receiptdate - l_shipdate)::double) as avg_days,
       cast(min(l_receiptdate - l_shipdate) as integer) as min_days,
       cast(max(l_receiptdate - l_shipdate) as integer) as max_days
from latest_lines where l_shipmode is not null group by 1, 2
