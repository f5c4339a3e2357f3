-- uses latest_cte
with s as (
    select ps_partkey, cast(sum(ps_availqty) as bigint) as available
    from (select distinct ps_partkey, ps_suppkey, ps_availqty from partsupp) group by 1
),
u as (
    select l_partkey, sum(l_quantity) as u from latest_lines
    where l_shipdate between date '2000-01-01' and date '2000-12-31' group by 1
)
select s.ps_partkey, s.available, cast(coalesce(u.u, 0) as decimal(22,2)) as units_12m,
       case when coalesce(u.u, 0) = 0 then null else s.available::double / (u.u::double / 12.0) end as cover_months
from s left join u on s.ps_partkey = u.l_partkey
