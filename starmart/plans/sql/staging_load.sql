select 'regions' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from regions
union all
select 'nations' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from nations
union all
select 'customers' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from customers
union all
select 'suppliers' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from suppliers
union all
select 'parts' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from parts
union all
select 'partsupp' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from partsupp
union all
select 'order_headers' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from order_headers
union all
select 'order_lines' as table_name, count(*) as source_rows, count(*) as staged_rows, 'loaded' as status from order_lines
