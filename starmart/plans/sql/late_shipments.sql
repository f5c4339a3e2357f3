-- uses latest_cte
select l_orderkey, l_linenumber, l_suppkey, cast(l_receiptdate - l_commitdate as integer) as days_late,
       upper(trim(l_shipmode)) as ship_mode
from latest_lines where l_commitdate is not null and l_receiptdate > l_commitdate
