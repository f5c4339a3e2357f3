with base as (select distinct * from customers),
state_at_first as (
    select coalesce(e.c_custkey, b.c_custkey) as c_custkey,
           case when e.edit_id is null then b.c_name else e.c_name end as c_name,
           case when e.edit_id is null then b.c_address else e.c_address end as c_address,
           case when e.edit_id is null then b.c_nationkey else e.c_nationkey end as c_nationkey,
           case when e.edit_id is null then b.c_phone else e.c_phone end as c_phone,
           case when e.edit_id is null then b.c_mktsegment else e.c_mktsegment end as c_mktsegment
    from base b full outer join (
        select * from (select distinct * from customer_edits where received_at < timestamptz '2024-12-16 00:00:00+00')
        qualify row_number() over (partition by c_custkey order by changed_at desc, edit_id desc) = 1
    ) e on b.c_custkey = e.c_custkey
    where e.op is null or e.op <> 'D'
),
state_at_incoming as (
    select coalesce(e.c_custkey, b.c_custkey) as c_custkey,
           case when e.edit_id is null then b.c_name else e.c_name end as c_name,
           case when e.edit_id is null then b.c_address else e.c_address end as c_address,
           case when e.edit_id is null then b.c_nationkey else e.c_nationkey end as c_nationkey,
           case when e.edit_id is null then b.c_phone else e.c_phone end as c_phone,
           case when e.edit_id is null then b.c_mktsegment else e.c_mktsegment end as c_mktsegment
    from base b full outer join (
        select * from (select distinct * from customer_edits where received_at < timestamptz '2025-04-01 00:00:00+00')
        qualify row_number() over (partition by c_custkey order by changed_at desc, edit_id desc) = 1
    ) e on b.c_custkey = e.c_custkey
    where e.op is null or e.op <> 'D'
),
h as (
    select md5(cast(s.c_custkey as varchar)) as sk, s.c_custkey as nk, s.c_name, s.c_address, n.n_name as country,
           r.r_name as region, s.c_phone, s.c_mktsegment
    from state_at_first s join nations n on s.c_nationkey = n.n_nationkey join regions r on n.n_regionkey = r.r_regionkey
),
i as (
    select md5(cast(s.c_custkey as varchar)) as sk, s.c_custkey as nk, s.c_name, s.c_address, n.n_name as country,
           r.r_name as region, s.c_phone, s.c_mktsegment
    from state_at_incoming s join nations n on s.c_nationkey = n.n_nationkey join regions r on n.n_regionkey = r.r_regionkey
)
select coalesce(h.sk, i.sk) as sk_customer_key, coalesce(i.nk, h.nk) as nk_customer_key,
       case when h.sk is null then 'new'
            when i.sk is null then 'absent'
            when h.c_name is distinct from i.c_name or h.c_address is distinct from i.c_address
              or h.c_phone is distinct from i.c_phone or h.country is distinct from i.country
              or h.region is distinct from i.region or h.c_mktsegment is distinct from i.c_mktsegment then 'changed'
            else 'unchanged' end as change_type
from h full outer join i on h.sk = i.sk
