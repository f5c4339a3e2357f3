-- uses marts_cte
select k.o_orderkey,
       case
         when not exists (select 1 from order_lines l where l.l_orderkey = k.o_orderkey) then 'no_lines'
         when not exists (select 1 from order_lines l join partsupp p on l.l_partkey = p.ps_partkey and l.l_suppkey = p.ps_suppkey
                          where l.l_orderkey = k.o_orderkey) then 'no_offer'
         when not exists (select 1 from order_headers h join dim_customer d on h.o_custkey = d.nk_customer_key
                          where h.o_orderkey = k.o_orderkey) then 'unknown_customer'
         else 'outside_calendar'
       end as reason
from (select distinct o_orderkey from order_headers) k
where k.o_orderkey not in (select dd_order_key from fct_sales_summary)
