-- uses latest_cte
select o_orderstatus, count(*) as orders from latest_headers group by 1
