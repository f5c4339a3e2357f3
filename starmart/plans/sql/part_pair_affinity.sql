-- uses latest_cte
with op as (select distinct l_orderkey, l_partkey from latest_lines),
n as (select count(distinct l_orderkey) as n from latest_lines)
select a.l_partkey as part_a, b.l_partkey as part_b, count(*) as orders, count(*)::double / n.n as support
from op a join op b on a.l_orderkey = b.l_orderkey and a.l_partkey < b.l_partkey, n
group by 1, 2, n.n having count(*) >= 2
