-- uses marts_cte
select * from dim_customer
