-- uses latest_cte
with lt as (
    select l_orderkey, cast(round(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)), 2) as decimal(18,2)) as line_total
    from latest_lines group by 1
)
select h.o_orderkey, h.o_totalprice, lt.line_total, cast(h.o_totalprice - lt.line_total as decimal(18,2)) as difference
from latest_headers h join lt on h.o_orderkey = lt.l_orderkey
where abs(h.o_totalprice - lt.line_total) > 0.01
