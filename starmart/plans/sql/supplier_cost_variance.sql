select ps_partkey, count(*) as offers, min(ps_supplycost) as min_cost, max(ps_supplycost) as max_cost,
       max(ps_supplycost)::double / min(ps_supplycost)::double as spread_ratio
from (select distinct * from partsupp where ps_supplycost is not null)
group by ps_partkey having count(*) >= 2
