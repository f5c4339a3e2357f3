-- uses marts_cte
with members as (
    select distinct sk_customer_key, nk_customer_key, market_segment, region from dim_customer
),
cust as (
    select market_segment, region, count(distinct nk_customer_key) as customers
    from members group by 1, 2
),
ord as (
    select m.market_segment, m.region, count(distinct f.dd_order_key) as orders, sum(f.revenue) as revenue
    from fct_sales_summary f
    join (select distinct sk_customer_key, market_segment, region from members) m using (sk_customer_key)
    group by 1, 2
)
select c.market_segment, c.region, c.customers,
       coalesce(o.orders, 0) as orders,
       cast(coalesce(o.revenue, 0) as decimal(22,2)) as revenue
from cust c
left join ord o on c.market_segment is not distinct from o.market_segment
               and c.region is not distinct from o.region
