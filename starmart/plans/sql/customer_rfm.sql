-- uses latest_cte
with per as (
    select o_custkey, cast(date '2001-07-01' - max(o_orderdate) as integer) as recency_days,
           count(*) as frequency, cast(sum(o_totalprice) as decimal(22,2)) as monetary
    from latest_headers where o_orderdate is not null group by o_custkey
)
select o_custkey, recency_days, frequency, monetary,
       cast(1 + floor(5 * (rank() over (order by recency_days desc) - 1) / (count(*) over ())) as integer) as r_score,
       cast(1 + floor(5 * (rank() over (order by frequency) - 1) / (count(*) over ())) as integer) as f_score,
       cast(1 + floor(5 * (rank() over (order by monetary) - 1) / (count(*) over ())) as integer) as m_score
from per
