-- uses latest_cte
select upper(trim(p.p_type)) as part_type, count(*) as lines,
       count(*) filter (where l.l_returnflag = 'R') as returned,
       (count(*) filter (where l.l_returnflag = 'R'))::double / count(*) as rate
from latest_lines l join (select distinct p_partkey, p_type from parts) p on l.l_partkey = p.p_partkey
group by 1
