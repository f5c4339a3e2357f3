-- uses latest_cte
select l.l_suppkey, count(*) as lines, cast(sum(l.l_quantity) as decimal(22,2)) as units,
       cast(coalesce(sum(o.ps_supplycost * l.l_quantity), 0) as decimal(28,4)) as cost_of_units,
       (count(*) filter (where l.l_commitdate is not null and l.l_receiptdate <= l.l_commitdate))::double
         / nullif(count(*) filter (where l.l_commitdate is not null), 0) as on_time_rate,
       (count(*) filter (where l.l_returnflag = 'R'))::double / count(*) as return_rate
from latest_lines l
left join (select distinct ps_partkey, ps_suppkey, ps_supplycost from partsupp) o
  on l.l_partkey = o.ps_partkey and l.l_suppkey = o.ps_suppkey
group by l.l_suppkey
