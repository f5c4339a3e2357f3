with dim_supplier as (
    select md5(cast(s.s_suppkey as varchar)) as sk_supplier_key, s.s_suppkey as nk_supplier_key
    from suppliers s join nations n on s.s_nationkey = n.n_nationkey join regions r on n.n_regionkey = r.r_regionkey
)
select md5(cast(p.p_partkey as varchar) || '-' || cast(ps.ps_suppkey as varchar)) as sk_part_key, d.sk_supplier_key,
       p.p_partkey as nk_part_key, p.p_name as part_name, p.p_mfgr as part_manufacturer, p.p_brand as part_brand,
       p.p_type as part_type, p.p_size as part_size, p.p_container as part_container, ps.ps_availqty as available_qty,
       p.p_retailprice as retail_price, ps.ps_supplycost as supply_cost
from parts p join partsupp ps on p.p_partkey = ps.ps_partkey join dim_supplier d on ps.ps_suppkey = d.nk_supplier_key
