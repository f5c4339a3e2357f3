select 'order_headers' as table_name, cast(o_loaded_at as date) as load_date, count(*) as row_count
from order_headers group by 2
union all
select 'order_lines', cast(l_loaded_at as date), count(*) from order_lines group by 2
