select l_orderkey, l_partkey, l_suppkey, l_linenumber, l_shipdate, l_commitdate, l_receiptdate, l_returnflag,
       l_shipmode, l_extendedprice, l_quantity,
       cast(round(sum(l_extendedprice * l_discount), 2) as decimal(18,2)) as discount_price,
       cast(round(sum(l_extendedprice * (1 - l_discount) * l_tax), 2) as decimal(18,2)) as tax_price,
       cast(round(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)), 2) as decimal(18,2)) as total_price
from order_lines
group by l_orderkey, l_partkey, l_suppkey, l_linenumber, l_shipdate, l_commitdate, l_receiptdate, l_returnflag,
         l_shipmode, l_extendedprice, l_quantity
