with ev as (
    select * from (select distinct * from partsupp_edits)
    qualify row_number() over (partition by ps_partkey, ps_suppkey order by changed_at desc, edit_id desc) = 1
),
base as (select distinct ps_partkey, ps_suppkey, ps_availqty, ps_supplycost from partsupp)
select coalesce(e.ps_partkey, b.ps_partkey) as ps_partkey, coalesce(e.ps_suppkey, b.ps_suppkey) as ps_suppkey,
       case when e.edit_id is null then b.ps_availqty else e.ps_availqty end as ps_availqty,
       case when e.edit_id is null then b.ps_supplycost else e.ps_supplycost end as ps_supplycost,
       e.changed_at as last_changed_at
from base b full outer join ev e on b.ps_partkey = e.ps_partkey and b.ps_suppkey = e.ps_suppkey
where e.op is null or e.op <> 'D'
