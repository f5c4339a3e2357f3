select 'l_orderkey->o_orderkey' as relation, count(*) as child_rows, count(*) filter (where l_orderkey is null) as null_rows,
       count(*) filter (where l_orderkey is not null and l_orderkey not in (select o_orderkey from order_headers where o_orderkey is not null)) as orphan_rows
from order_lines
union all
select '(l_partkey,l_suppkey)->(ps_partkey,ps_suppkey)', count(*), count(*) filter (where l_partkey is null or l_suppkey is null),
       count(*) filter (where l_partkey is not null and l_suppkey is not null and not exists (
           select 1 from partsupp p where p.ps_partkey = l.l_partkey and p.ps_suppkey = l.l_suppkey))
from order_lines l
union all
select 'l_partkey->p_partkey', count(*), count(*) filter (where l_partkey is null),
       count(*) filter (where l_partkey is not null and l_partkey not in (select p_partkey from parts where p_partkey is not null))
from order_lines
union all
select 'l_suppkey->s_suppkey', count(*), count(*) filter (where l_suppkey is null),
       count(*) filter (where l_suppkey is not null and l_suppkey not in (select s_suppkey from suppliers where s_suppkey is not null))
from order_lines
union all
select 'o_custkey->c_custkey', count(*), count(*) filter (where o_custkey is null),
       count(*) filter (where o_custkey is not null and o_custkey not in (select c_custkey from customers where c_custkey is not null))
from order_headers
union all
select 'c_nationkey->n_nationkey', count(*), count(*) filter (where c_nationkey is null),
       count(*) filter (where c_nationkey is not null and c_nationkey not in (select n_nationkey from nations where n_nationkey is not null))
from customers
union all
select 's_nationkey->n_nationkey', count(*), count(*) filter (where s_nationkey is null),
       count(*) filter (where s_nationkey is not null and s_nationkey not in (select n_nationkey from nations where n_nationkey is not null))
from suppliers
union all
select 'ps_partkey->p_partkey', count(*), count(*) filter (where ps_partkey is null),
       count(*) filter (where ps_partkey is not null and ps_partkey not in (select p_partkey from parts where p_partkey is not null))
from partsupp
union all
select 'ps_suppkey->s_suppkey', count(*), count(*) filter (where ps_suppkey is null),
       count(*) filter (where ps_suppkey is not null and ps_suppkey not in (select s_suppkey from suppliers where s_suppkey is not null))
from partsupp
union all
select 'n_regionkey->r_regionkey', count(*), count(*) filter (where n_regionkey is null),
       count(*) filter (where n_regionkey is not null and n_regionkey not in (select r_regionkey from regions where r_regionkey is not null))
from nations
