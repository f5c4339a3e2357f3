with ev as (
    select * from (select distinct * from supplier_edits where received_at < timestamptz '2025-04-01 00:00:00+00')
    qualify row_number() over (partition by s_suppkey order by changed_at desc, edit_id desc) = 1
),
base as (select distinct * from suppliers)
select coalesce(e.s_suppkey, b.s_suppkey) as s_suppkey,
       case when e.edit_id is null then b.s_name else e.s_name end as s_name,
       case when e.edit_id is null then b.s_address else e.s_address end as s_address,
       case when e.edit_id is null then b.s_nationkey else e.s_nationkey end as s_nationkey,
       case when e.edit_id is null then b.s_phone else e.s_phone end as s_phone,
       case when e.edit_id is null then b.s_acctbal else e.s_acctbal end as s_acctbal,
       b.s_comment
from base b full outer join ev e on b.s_suppkey = e.s_suppkey
where e.op is null or e.op <> 'D'
