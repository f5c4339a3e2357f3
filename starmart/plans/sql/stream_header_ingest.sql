-- uses latest_cte
select o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_loaded_at from latest_headers
