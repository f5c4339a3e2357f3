-- uses marts_cte
select l_orderkey, cast(round(qty, 0) as decimal(18,0)) as total_order_qty,
       cast(round(disc, 2) as decimal(18,2)) as total_discount_value,
       cast(round(tax, 2) as decimal(18,2)) as total_tax_value,
       o_totalprice as revenue, cast(round(cost, 2) as decimal(18,2)) as cogs,
       cast(round(o_totalprice - cost, 2) as decimal(18,2)) as gross_profit,
       case when o_totalprice = 0 or cost is null then null else
         cast(cast(sign(cast((o_totalprice - cost) * 10000 as hugeint))
              * ((abs(cast((o_totalprice - cost) * 10000 as hugeint)) * 200 + cast(o_totalprice * 100 as hugeint))
                 // (2 * cast(o_totalprice * 100 as hugeint))) as decimal(38,0)) / 100 as decimal(18,2))
       end as profit_margin_percentage
from order_agg
