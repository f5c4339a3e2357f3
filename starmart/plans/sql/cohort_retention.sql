-- uses latest_cte
with act as (
    select distinct o_custkey, date_trunc('month', o_orderdate)::date as m
    from latest_headers where o_orderdate is not null
),
coh as (select o_custkey, min(m) as cohort_month from act group by 1),
sz as (select cohort_month, count(*) as cohort_size from coh group by 1)
select c.cohort_month, cast(datediff('month', c.cohort_month, a.m) as integer) as month_offset,
       count(*) as active, s.cohort_size, count(*)::double / s.cohort_size as retention
from act a join coh c using (o_custkey) join sz s using (cohort_month)
group by c.cohort_month, 2, s.cohort_size
