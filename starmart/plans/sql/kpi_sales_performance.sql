-- uses marts_cte
select grain, period_start, count(distinct dd_order_key) as orders,
       cast(sum(total_order_qty) as decimal(28,0)) as units,
       cast(sum(revenue) as decimal(22,2)) as revenue
from (
    select 'day' as grain, order_date as period_start, * from fct_sales_summary
    union all
    select 'month', date_trunc('month', order_date)::date, * from fct_sales_summary
    union all
    select 'year', date_trunc('year', order_date)::date, * from fct_sales_summary
) t
group by grain, period_start
