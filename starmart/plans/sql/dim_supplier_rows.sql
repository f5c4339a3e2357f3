select md5(cast(s.s_suppkey as varchar)) as sk_supplier_key, s.s_suppkey as nk_supplier_key, s.s_name as supp_name,
       s.s_address as supp_address, n.n_name as supp_country, r.r_name as region, s.s_phone as supp_phone,
       s.s_acctbal as account_balance
from suppliers s join nations n on s.s_nationkey = n.n_nationkey join regions r on n.n_regionkey = r.r_regionkey
