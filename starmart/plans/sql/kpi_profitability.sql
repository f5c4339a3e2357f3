-- uses marts_cte
with per_group as (
    select d.region, cast(year(f.order_date) as integer) as order_year,
           sum(f.revenue) as revenue, sum(f.cogs) as cogs, sum(f.gross_profit) as gross_profit
    from fct_sales_summary f
    join (select distinct sk_customer_key, region from dim_customer) d using (sk_customer_key)
    group by 1, 2
)
select region, order_year,
       cast(revenue as decimal(22,2)) as revenue,
       cast(cogs as decimal(28,2)) as cogs,
       cast(gross_profit as decimal(28,2)) as gross_profit,
       case when revenue = 0 then null else
         cast(cast(sign(cast(gross_profit * 10000 as hugeint))
              * ((abs(cast(gross_profit * 10000 as hugeint)) * 200 + cast(revenue * 100 as hugeint))
                 // (2 * cast(revenue * 100 as hugeint))) as decimal(38,0)) / 100 as decimal(18,2))
       end as margin_pct
from per_group
