-- uses marts_cte
with m as (
    select date_trunc('month', order_date)::date as month_start,
           cast(sum(revenue) as decimal(22,2)) as revenue
    from fct_sales_summary group by 1
)
select m.month_start, m.revenue, p.revenue as prior_revenue,
       case when p.revenue is null or p.revenue = 0 then null else
         cast(cast(sign(cast((m.revenue - p.revenue) * 10000 as hugeint))
              * ((abs(cast((m.revenue - p.revenue) * 10000 as hugeint)) * 200 + cast(p.revenue * 100 as hugeint))
                 // (2 * cast(p.revenue * 100 as hugeint))) as decimal(38,0)) / 100 as decimal(18,2))
       end as yoy_pct
from m left join m p on p.month_start = (m.month_start - interval 12 month)::date
