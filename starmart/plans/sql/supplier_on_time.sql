-- uses latest_cte
select l_suppkey, count(*) as lines,
       count(*) filter (where l_receiptdate <= l_commitdate) as on_time,
       (count(*) filter (where l_receiptdate <= l_commitdate))::double / count(*) as rate
from latest_lines where l_commitdate is not null group by l_suppkey
