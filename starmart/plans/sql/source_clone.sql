select 'regions' as table_name, count(*) as row_count from regions
union all
select 'nations' as table_name, count(*) as row_count from nations
union all
select 'customers' as table_name, count(*) as row_count from customers
union all
select 'suppliers' as table_name, count(*) as row_count from suppliers
union all
select 'parts' as table_name, count(*) as row_count from parts
union all
select 'partsupp' as table_name, count(*) as row_count from partsupp
union all
select 'order_headers' as table_name, count(*) as row_count from order_headers
union all
select 'order_lines' as table_name, count(*) as row_count from order_lines
union all
select 'customer_edits' as table_name, count(*) as row_count from customer_edits
union all
select 'supplier_edits' as table_name, count(*) as row_count from supplier_edits
union all
select 'partsupp_edits' as table_name, count(*) as row_count from partsupp_edits
