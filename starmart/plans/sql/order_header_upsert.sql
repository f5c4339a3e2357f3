-- uses latest_cte
select * from latest_headers
