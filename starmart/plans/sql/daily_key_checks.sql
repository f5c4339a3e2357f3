with h as (select o_orderkey as k, cast(o_loaded_at as date) as d from order_headers),
l as (select l_orderkey as k, l_linenumber as n, cast(l_loaded_at as date) as d from order_lines),
h2 as (select d from h qualify row_number() over (partition by k order by d) = 2),
l2 as (select d from l qualify row_number() over (partition by k, n order by d) = 2),
first_header as (select k, min(d) as d from h group by k),
days as (select d from h union select d from l)
select days.d as load_date,
  (select count(*) from h where h.d <= days.d) as header_rows,
  (select count(*) from l where l.d <= days.d) as line_rows,
  (select count(*) from h2 where h2.d <= days.d) as repeated_orders,
  (select count(*) from l2 where l2.d <= days.d) as repeated_lines,
  (select count(*) from l left join first_header f on f.k = l.k
   where l.d <= days.d and (f.d is null or f.d > days.d)) as orphan_lines
from days
