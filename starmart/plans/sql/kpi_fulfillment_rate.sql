-- uses marts_cte
select date_trunc('month', order_date)::date as order_month,
       count(distinct dd_order_key) as orders,
       count(distinct case when order_status = 'F' then dd_order_key end) as fulfilled,
       count(distinct case when order_status = 'F' then dd_order_key end)::double
         / count(distinct dd_order_key) as rate
from fct_sales_summary
group by 1
