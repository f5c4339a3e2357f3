with ev as (
    select * from (select distinct * from customer_edits where received_at < timestamptz '2025-04-01 00:00:00+00')
    qualify row_number() over (partition by c_custkey order by changed_at desc, edit_id desc) = 1
),
base as (select distinct * from customers)
select coalesce(e.c_custkey, b.c_custkey) as c_custkey,
       case when e.edit_id is null then b.c_name else e.c_name end as c_name,
       case when e.edit_id is null then b.c_address else e.c_address end as c_address,
       case when e.edit_id is null then b.c_nationkey else e.c_nationkey end as c_nationkey,
       case when e.edit_id is null then b.c_phone else e.c_phone end as c_phone,
       case when e.edit_id is null then b.c_acctbal else e.c_acctbal end as c_acctbal,
       case when e.edit_id is null then b.c_mktsegment else e.c_mktsegment end as c_mktsegment,
       b.c_comment
from base b full outer join ev e on b.c_custkey = e.c_custkey
where e.op is null or e.op <> 'D'
