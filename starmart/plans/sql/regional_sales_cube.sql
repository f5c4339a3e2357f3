-- uses marts_cte
with base as (
    select d.region, d.cust_country as nation, cast(year(f.order_date) as integer) as order_year,
           f.dd_order_key, f.revenue
    from fct_sales_summary f
    join (select distinct sk_customer_key, cust_country, region from dim_customer) d using (sk_customer_key)
)
select 'nation_year' as grouping_level, region, nation, order_year,
       count(distinct dd_order_key) as orders, cast(sum(revenue) as decimal(22,2)) as revenue
from base group by region, nation, order_year
union all
select 'nation', region, nation, null, count(distinct dd_order_key), cast(sum(revenue) as decimal(22,2))
from base group by region, nation
union all
select 'region', region, null, null, count(distinct dd_order_key), cast(sum(revenue) as decimal(22,2))
from base group by region
union all
select 'total', null, null, null, count(distinct dd_order_key), cast(sum(revenue) as decimal(22,2))
from base
