-- uses marts_cte
select sk_sales_summary, dd_order_key, sk_customer_key, order_date, order_status,
       total_order_qty, total_discount_value, total_tax_value, revenue, cogs, gross_profit,
       cast(margin_raw as decimal(18,2)) as profit_margin_percentage
from fct_sales_summary
