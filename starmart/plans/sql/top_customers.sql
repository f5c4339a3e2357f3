-- uses latest_cte
with fct as (
    select * from (
        select o.o_custkey, o.o_orderkey, o.o_totalprice, o.o_orderdate from latest_headers o
        where o.o_orderdate between date '1990-01-01' and date '2000-12-30'
          and exists (select 1 from latest_lines l
                      join (select distinct ps_partkey, ps_suppkey from partsupp) ps
                        on l.l_partkey = ps.ps_partkey and l.l_suppkey = ps.ps_suppkey
                      where l.l_orderkey = o.o_orderkey)
    )
),
cust as (
    select distinct c.c_custkey, r.r_name as region
    from customers c join nations n on c.c_nationkey = n.n_nationkey join regions r on n.n_regionkey = r.r_regionkey
),
per as (
    select c.region, c.c_custkey as nk_customer_key, cast(sum(f.o_totalprice) as decimal(22,2)) as revenue
    from fct f join cust c on f.o_custkey = c.c_custkey group by 1, 2
)
select region, nk_customer_key, revenue, rank_no from (
    select *, cast(rank() over (partition by region order by revenue desc) as integer) as rank_no from per
) where rank_no <= 10
