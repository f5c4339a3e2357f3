select 'regions' as table_name, (select count(*) from regions) as row_count, (select count(*) from (select distinct * from regions)) as distinct_rows, (select count(*) from (select distinct r_regionkey from regions)) as distinct_keys, (select count(*) from (select r_regionkey from (select distinct * from regions) group by r_regionkey having count(*) >= 2)) as conflicting_keys
union all
select 'nations' as table_name, (select count(*) from nations) as row_count, (select count(*) from (select distinct * from nations)) as distinct_rows, (select count(*) from (select distinct n_nationkey from nations)) as distinct_keys, (select count(*) from (select n_nationkey from (select distinct * from nations) group by n_nationkey having count(*) >= 2)) as conflicting_keys
union all
select 'customers' as table_name, (select count(*) from customers) as row_count, (select count(*) from (select distinct * from customers)) as distinct_rows, (select count(*) from (select distinct c_custkey from customers)) as distinct_keys, (select count(*) from (select c_custkey from (select distinct * from customers) group by c_custkey having count(*) >= 2)) as conflicting_keys
union all
select 'suppliers' as table_name, (select count(*) from suppliers) as row_count, (select count(*) from (select distinct * from suppliers)) as distinct_rows, (select count(*) from (select distinct s_suppkey from suppliers)) as distinct_keys, (select count(*) from (select s_suppkey from (select distinct * from suppliers) group by s_suppkey having count(*) >= 2)) as conflicting_keys
union all
select 'parts' as table_name, (select count(*) from parts) as row_count, (select count(*) from (select distinct * from parts)) as distinct_rows, (select count(*) from (select distinct p_partkey from parts)) as distinct_keys, (select count(*) from (select p_partkey from (select distinct * from parts) group by p_partkey having count(*) >= 2)) as conflicting_keys
union all
select 'partsupp' as table_name, (select count(*) from partsupp) as row_count, (select count(*) from (select distinct * from partsupp)) as distinct_rows, (select count(*) from (select distinct ps_partkey, ps_suppkey from partsupp)) as distinct_keys, (select count(*) from (select ps_partkey, ps_suppkey from (select distinct * from partsupp) group by ps_partkey, ps_suppkey having count(*) >= 2)) as conflicting_keys
union all
select 'order_headers' as table_name, (select count(*) from order_headers) as row_count, (select count(*) from (select distinct * from order_headers)) as distinct_rows, (select count(*) from (select distinct o_orderkey from order_headers)) as distinct_keys, (select count(*) from (select o_orderkey from (select distinct * from order_headers) group by o_orderkey having count(*) >= 2)) as conflicting_keys
union all
select 'order_lines' as table_name, (select count(*) from order_lines) as row_count, (select count(*) from (select distinct * from order_lines)) as distinct_rows, (select count(*) from (select distinct l_orderkey, l_linenumber from order_lines)) as distinct_keys, (select count(*) from (select l_orderkey, l_linenumber from (select distinct * from order_lines) group by l_orderkey, l_linenumber having count(*) >= 2)) as conflicting_keys
union all
select 'customer_edits' as table_name, (select count(*) from customer_edits) as row_count, (select count(*) from (select distinct * from customer_edits)) as distinct_rows, (select count(*) from (select distinct edit_id from customer_edits)) as distinct_keys, (select count(*) from (select edit_id from (select distinct * from customer_edits) group by edit_id having count(*) >= 2)) as conflicting_keys
union all
select 'supplier_edits' as table_name, (select count(*) from supplier_edits) as row_count, (select count(*) from (select distinct * from supplier_edits)) as distinct_rows, (select count(*) from (select distinct edit_id from supplier_edits)) as distinct_keys, (select count(*) from (select edit_id from (select distinct * from supplier_edits) group by edit_id having count(*) >= 2)) as conflicting_keys
union all
select 'partsupp_edits' as table_name, (select count(*) from partsupp_edits) as row_count, (select count(*) from (select distinct * from partsupp_edits)) as distinct_rows, (select count(*) from (select distinct edit_id from partsupp_edits)) as distinct_keys, (select count(*) from (select edit_id from (select distinct * from partsupp_edits) group by edit_id having count(*) >= 2)) as conflicting_keys
