-- uses latest_cte
with t as (
    select l_suppkey, date_trunc('month', l_shipdate)::date as ship_month, l_receiptdate - l_shipdate as d
    from latest_lines
),
r as (
    select *, row_number() over (partition by l_suppkey, ship_month order by d) as pos,
           count(*) over (partition by l_suppkey, ship_month) as n
    from t
)
select l_suppkey, ship_month, n as lines, cast(max(d) filter (where pos = greatest(ceil(0.5 * n), 1)) as integer) as median_days
from r group by l_suppkey, ship_month, n
