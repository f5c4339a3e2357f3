-- uses latest_cte
with per as (
    select upper(trim(p.p_type)) as part_type, p.p_partkey,
           cast(sum(l.l_extendedprice * (1 - l.l_discount)) as decimal(28,4)) as net_revenue,
           cast(coalesce(sum(o.ps_supplycost * l.l_quantity), 0) as decimal(28,2)) as cost
    from latest_lines l
    join (select distinct ps_partkey, ps_suppkey, ps_supplycost from partsupp) o
      on l.l_partkey = o.ps_partkey and l.l_suppkey = o.ps_suppkey
    join (select distinct p_partkey, p_type from parts) p on l.l_partkey = p.p_partkey
    group by 1, 2
)
select part_type, p_partkey, net_revenue, cost, cast(net_revenue - cost as decimal(29,4)) as profit,
       cast(rank() over (partition by part_type order by net_revenue - cost desc) as integer) as rank_no
from per
