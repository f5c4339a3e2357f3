-- uses latest_cte
with pp as (
    select l_partkey, l_suppkey, sum(l_quantity) as u from latest_lines group by 1, 2
)
select l_partkey, count(*) as suppliers, cast(sum(u) as decimal(22,2)) as units,
       arg_max(l_suppkey, (u, -l_suppkey)) as top_suppkey,
       case when sum(u) = 0 then null else max(u)::double / sum(u)::double end as top_share
from pp group by l_partkey
