-- uses marts_cte
with w as (
    select date_trunc('week', order_date)::date as week_start,
           count(distinct dd_order_key) as orders,
           cast(sum(revenue) as decimal(22,2)) as revenue
    from fct_sales_summary group by 1
)
select w.week_start, cast(isoyear(w.week_start) as integer) as iso_year,
       cast(weekofyear(w.week_start) as integer) as iso_week,
       w.orders, w.revenue, p.revenue as prev_revenue,
       cast(w.revenue - p.revenue as decimal(23,2)) as wow_change
from w left join w p on p.week_start = w.week_start - interval 7 day
