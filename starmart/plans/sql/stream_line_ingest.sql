-- uses latest_cte
select l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax,
       l_shipdate, l_loaded_at
from latest_lines
