select 'regions' as table_name, 'r_regionkey' as column_name, count(*) as row_count, count(*) - count(r_regionkey) as null_count, count(distinct r_regionkey) as distinct_values from regions
union all
select 'regions' as table_name, 'r_name' as column_name, count(*) as row_count, count(*) - count(r_name) as null_count, count(distinct r_name) as distinct_values from regions
union all
select 'regions' as table_name, 'r_comment' as column_name, count(*) as row_count, count(*) - count(r_comment) as null_count, count(distinct r_comment) as distinct_values from regions
union all
select 'nations' as table_name, 'n_nationkey' as column_name, count(*) as row_count, count(*) - count(n_nationkey) as null_count, count(distinct n_nationkey) as distinct_values from nations
union all
select 'nations' as table_name, 'n_name' as column_name, count(*) as row_count, count(*) - count(n_name) as null_count, count(distinct n_name) as distinct_values from nations
union all
select 'nations' as table_name, 'n_regionkey' as column_name, count(*) as row_count, count(*) - count(n_regionkey) as null_count, count(distinct n_regionkey) as distinct_values from nations
union all
select 'nations' as table_name, 'n_comment' as column_name, count(*) as row_count, count(*) - count(n_comment) as null_count, count(distinct n_comment) as distinct_values from nations
union all
select 'customers' as table_name, 'c_custkey' as column_name, count(*) as row_count, count(*) - count(c_custkey) as null_count, count(distinct c_custkey) as distinct_values from customers
union all
select 'customers' as table_name, 'c_name' as column_name, count(*) as row_count, count(*) - count(c_name) as null_count, count(distinct c_name) as distinct_values from customers
union all
select 'customers' as table_name, 'c_address' as column_name, count(*) as row_count, count(*) - count(c_address) as null_count, count(distinct c_address) as distinct_values from customers
union all
select 'customers' as table_name, 'c_nationkey' as column_name, count(*) as row_count, count(*) - count(c_nationkey) as null_count, count(distinct c_nationkey) as distinct_values from customers
union all
select 'customers' as table_name, 'c_phone' as column_name, count(*) as row_count, count(*) - count(c_phone) as null_count, count(distinct c_phone) as distinct_values from customers
union all
select 'customers' as table_name, 'c_acctbal' as column_name, count(*) as row_count, count(*) - count(c_acctbal) as null_count, count(distinct c_acctbal) as distinct_values from customers
union all
select 'customers' as table_name, 'c_mktsegment' as column_name, count(*) as row_count, count(*) - count(c_mktsegment) as null_count, count(distinct c_mktsegment) as distinct_values from customers
union all
select 'customers' as table_name, 'c_comment' as column_name, count(*) as row_count, count(*) - count(c_comment) as null_count, count(distinct c_comment) as distinct_values from customers
union all
select 'suppliers' as table_name, 's_suppkey' as column_name, count(*) as row_count, count(*) - count(s_suppkey) as null_count, count(distinct s_suppkey) as distinct_values from suppliers
union all
select 'suppliers' as table_name, 's_name' as column_name, count(*) as row_count, count(*) - count(s_name) as null_count, count(distinct s_name) as distinct_values from suppliers
union all
select 'suppliers' as table_name, 's_address' as column_name, count(*) as row_count, count(*) - count(s_address) as null_count, count(distinct s_address) as distinct_values from suppliers
union all
select 'suppliers' as table_name, 's_nationkey' as column_name, count(*) as row_count, count(*) - count(s_nationkey) as null_count, count(distinct s_nationkey) as distinct_values from suppliers
union all
select 'suppliers' as table_name, 's_phone' as column_name, count(*) as row_count, count(*) - count(s_phone) as null_count, count(distinct s_phone) as distinct_values from suppliers
union all
select 'suppliers' as table_name, 's_acctbal' as column_name, count(*) as row_count, count(*) - count(s_acctbal) as null_count, count(distinct s_acctbal) as distinct_values from suppliers
union all
select 'suppliers' as table_name, 's_comment' as column_name, count(*) as row_count, count(*) - count(s_comment) as null_count, count(distinct s_comment) as distinct_values from suppliers
union all
select 'parts' as table_name, 'p_partkey' as column_name, count(*) as row_count, count(*) - count(p_partkey) as null_count, count(distinct p_partkey) as distinct_values from parts
union all
select 'parts' as table_name, 'p_name' as column_name, count(*) as row_count, count(*) - count(p_name) as null_count, count(distinct p_name) as distinct_values from parts
union all
select 'parts' as table_name, 'p_mfgr' as column_name, count(*) as row_count, count(*) - count(p_mfgr) as null_count, count(distinct p_mfgr) as distinct_values from parts
union all
select 'parts' as table_name, 'p_brand' as column_name, count(*) as row_count, count(*) - count(p_brand) as null_count, count(distinct p_brand) as distinct_values from parts
union all
select 'parts' as table_name, 'p_type' as column_name, count(*) as row_count, count(*) - count(p_type) as null_count, count(distinct p_type) as distinct_values from parts
union all
select 'parts' as table_name, 'p_size' as column_name, count(*) as row_count, count(*) - count(p_size) as null_count, count(distinct p_size) as distinct_values from parts
union all
select 'parts' as table_name, 'p_container' as column_name, count(*) as row_count, count(*) - count(p_container) as null_count, count(distinct p_container) as distinct_values from parts
union all
select 'parts' as table_name, 'p_retailprice' as column_name, count(*) as row_count, count(*) - count(p_retailprice) as null_count, count(distinct p_retailprice) as distinct_values from parts
union all
select 'parts' as table_name, 'p_comment' as column_name, count(*) as row_count, count(*) - count(p_comment) as null_count, count(distinct p_comment) as distinct_values from parts
union all
select 'partsupp' as table_name, 'ps_partkey' as column_name, count(*) as row_count, count(*) - count(ps_partkey) as null_count, count(distinct ps_partkey) as distinct_values from partsupp
union all
select 'partsupp' as table_name, 'ps_suppkey' as column_name, count(*) as row_count, count(*) - count(ps_suppkey) as null_count, count(distinct ps_suppkey) as distinct_values from partsupp
union all
select 'partsupp' as table_name, 'ps_availqty' as column_name, count(*) as row_count, count(*) - count(ps_availqty) as null_count, count(distinct ps_availqty) as distinct_values from partsupp
union all
select 'partsupp' as table_name, 'ps_supplycost' as column_name, count(*) as row_count, count(*) - count(ps_supplycost) as null_count, count(distinct ps_supplycost) as distinct_values from partsupp
union all
select 'partsupp' as table_name, 'ps_comment' as column_name, count(*) as row_count, count(*) - count(ps_comment) as null_count, count(distinct ps_comment) as distinct_values from partsupp
union all
select 'order_headers' as table_name, 'o_orderkey' as column_name, count(*) as row_count, count(*) - count(o_orderkey) as null_count, count(distinct o_orderkey) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_custkey' as column_name, count(*) as row_count, count(*) - count(o_custkey) as null_count, count(distinct o_custkey) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_orderstatus' as column_name, count(*) as row_count, count(*) - count(o_orderstatus) as null_count, count(distinct o_orderstatus) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_totalprice' as column_name, count(*) as row_count, count(*) - count(o_totalprice) as null_count, count(distinct o_totalprice) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_orderdate' as column_name, count(*) as row_count, count(*) - count(o_orderdate) as null_count, count(distinct o_orderdate) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_orderpriority' as column_name, count(*) as row_count, count(*) - count(o_orderpriority) as null_count, count(distinct o_orderpriority) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_clerk' as column_name, count(*) as row_count, count(*) - count(o_clerk) as null_count, count(distinct o_clerk) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_shippriority' as column_name, count(*) as row_count, count(*) - count(o_shippriority) as null_count, count(distinct o_shippriority) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_comment' as column_name, count(*) as row_count, count(*) - count(o_comment) as null_count, count(distinct o_comment) as distinct_values from order_headers
union all
select 'order_headers' as table_name, 'o_loaded_at' as column_name, count(*) as row_count, count(*) - count(o_loaded_at) as null_count, count(distinct o_loaded_at) as distinct_values from order_headers
union all
select 'order_lines' as table_name, 'l_orderkey' as column_name, count(*) as row_count, count(*) - count(l_orderkey) as null_count, count(distinct l_orderkey) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_partkey' as column_name, count(*) as row_count, count(*) - count(l_partkey) as null_count, count(distinct l_partkey) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_suppkey' as column_name, count(*) as row_count, count(*) - count(l_suppkey) as null_count, count(distinct l_suppkey) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_linenumber' as column_name, count(*) as row_count, count(*) - count(l_linenumber) as null_count, count(distinct l_linenumber) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_quantity' as column_name, count(*) as row_count, count(*) - count(l_quantity) as null_count, count(distinct l_quantity) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_extendedprice' as column_name, count(*) as row_count, count(*) - count(l_extendedprice) as null_count, count(distinct l_extendedprice) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_discount' as column_name, count(*) as row_count, count(*) - count(l_discount) as null_count, count(distinct l_discount) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_tax' as column_name, count(*) as row_count, count(*) - count(l_tax) as null_count, count(distinct l_tax) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_returnflag' as column_name, count(*) as row_count, count(*) - count(l_returnflag) as null_count, count(distinct l_returnflag) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_linestatus' as column_name, count(*) as row_count, count(*) - count(l_linestatus) as null_count, count(distinct l_linestatus) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_shipdate' as column_name, count(*) as row_count, count(*) - count(l_shipdate) as null_count, count(distinct l_shipdate) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_commitdate' as column_name, count(*) as row_count, count(*) - count(l_commitdate) as null_count, count(distinct l_commitdate) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_receiptdate' as column_name, count(*) as row_count, count(*) - count(l_receiptdate) as null_count, count(distinct l_receiptdate) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_shipinstruct' as column_name, count(*) as row_count, count(*) - count(l_shipinstruct) as null_count, count(distinct l_shipinstruct) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_shipmode' as column_name, count(*) as row_count, count(*) - count(l_shipmode) as null_count, count(distinct l_shipmode) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_comment' as column_name, count(*) as row_count, count(*) - count(l_comment) as null_count, count(distinct l_comment) as distinct_values from order_lines
union all
select 'order_lines' as table_name, 'l_loaded_at' as column_name, count(*) as row_count, count(*) - count(l_loaded_at) as null_count, count(distinct l_loaded_at) as distinct_values from order_lines
union all
select 'customer_edits' as table_name, 'edit_id' as column_name, count(*) as row_count, count(*) - count(edit_id) as null_count, count(distinct edit_id) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'op' as column_name, count(*) as row_count, count(*) - count(op) as null_count, count(distinct op) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'changed_at' as column_name, count(*) as row_count, count(*) - count(changed_at) as null_count, count(distinct changed_at) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'received_at' as column_name, count(*) as row_count, count(*) - count(received_at) as null_count, count(distinct received_at) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_custkey' as column_name, count(*) as row_count, count(*) - count(c_custkey) as null_count, count(distinct c_custkey) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_name' as column_name, count(*) as row_count, count(*) - count(c_name) as null_count, count(distinct c_name) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_address' as column_name, count(*) as row_count, count(*) - count(c_address) as null_count, count(distinct c_address) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_nationkey' as column_name, count(*) as row_count, count(*) - count(c_nationkey) as null_count, count(distinct c_nationkey) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_phone' as column_name, count(*) as row_count, count(*) - count(c_phone) as null_count, count(distinct c_phone) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_acctbal' as column_name, count(*) as row_count, count(*) - count(c_acctbal) as null_count, count(distinct c_acctbal) as distinct_values from customer_edits
union all
select 'customer_edits' as table_name, 'c_mktsegment' as column_name, count(*) as row_count, count(*) - count(c_mktsegment) as null_count, count(distinct c_mktsegment) as distinct_values from customer_edits
union all
select 'supplier_edits' as table_name, 'edit_id' as column_name, count(*) as row_count, count(*) - count(edit_id) as null_count, count(distinct edit_id) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 'op' as column_name, count(*) as row_count, count(*) - count(op) as null_count, count(distinct op) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 'changed_at' as column_name, count(*) as row_count, count(*) - count(changed_at) as null_count, count(distinct changed_at) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 'received_at' as column_name, count(*) as row_count, count(*) - count(received_at) as null_count, count(distinct received_at) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 's_suppkey' as column_name, count(*) as row_count, count(*) - count(s_suppkey) as null_count, count(distinct s_suppkey) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 's_name' as column_name, count(*) as row_count, count(*) - count(s_name) as null_count, count(distinct s_name) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 's_address' as column_name, count(*) as row_count, count(*) - count(s_address) as null_count, count(distinct s_address) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 's_nationkey' as column_name, count(*) as row_count, count(*) - count(s_nationkey) as null_count, count(distinct s_nationkey) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 's_phone' as column_name, count(*) as row_count, count(*) - count(s_phone) as null_count, count(distinct s_phone) as distinct_values from supplier_edits
union all
select 'supplier_edits' as table_name, 's_acctbal' as column_name, count(*) as row_count, count(*) - count(s_acctbal) as null_count, count(distinct s_acctbal) as distinct_values from supplier_edits
union all
select 'partsupp_edits' as table_name, 'edit_id' as column_name, count(*) as row_count, count(*) - count(edit_id) as null_count, count(distinct edit_id) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'op' as column_name, count(*) as row_count, count(*) - count(op) as null_count, count(distinct op) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'changed_at' as column_name, count(*) as row_count, count(*) - count(changed_at) as null_count, count(distinct changed_at) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'received_at' as column_name, count(*) as row_count, count(*) - count(received_at) as null_count, count(distinct received_at) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'ps_partkey' as column_name, count(*) as row_count, count(*) - count(ps_partkey) as null_count, count(distinct ps_partkey) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'ps_suppkey' as column_name, count(*) as row_count, count(*) - count(ps_suppkey) as null_count, count(distinct ps_suppkey) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'ps_availqty' as column_name, count(*) as row_count, count(*) - count(ps_availqty) as null_count, count(distinct ps_availqty) as distinct_values from partsupp_edits
union all
select 'partsupp_edits' as table_name, 'ps_supplycost' as column_name, count(*) as row_count, count(*) - count(ps_supplycost) as null_count, count(distinct ps_supplycost) as distinct_values from partsupp_edits
