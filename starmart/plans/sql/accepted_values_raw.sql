select 'order_headers' as table_name, 'o_orderstatus' as column_name, o_orderstatus as bad_value, count(*) as row_count
from order_headers where o_orderstatus not in ('F', 'O', 'P') group by 3
union all
select 'order_lines', 'l_returnflag', l_returnflag, count(*) from order_lines
where l_returnflag not in ('R', 'A', 'N') group by 3
union all
select 'order_lines', 'l_linestatus', l_linestatus, count(*) from order_lines
where l_linestatus not in ('O', 'F') group by 3
union all
select 'order_lines', 'l_shipmode', l_shipmode, count(*) from order_lines
where l_shipmode not in ('REG AIR', 'MAIL', 'RAIL', 'SHIP', 'TRUCK', 'AIR', 'FOB') group by 3
union all
select 'customers', 'c_mktsegment', c_mktsegment, count(*) from customers
where c_mktsegment not in ('RETAIL', 'WHOLESALE', 'INDUSTRIAL', 'HOSPITALITY', 'PUBLIC') group by 3
