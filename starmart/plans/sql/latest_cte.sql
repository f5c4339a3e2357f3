with latest_headers as (
    select * from order_headers
    qualify row_number() over (partition by o_orderkey
        order by o_loaded_at desc, o_orderstatus desc nulls last, o_totalprice desc,
                 o_custkey desc, o_orderdate desc nulls last, o_orderpriority desc, o_clerk desc nulls last,
                 o_shippriority desc nulls last, o_comment desc nulls last) = 1
),
latest_lines as (
    select * from order_lines
    qualify row_number() over (partition by l_orderkey, l_linenumber
        order by l_loaded_at desc, l_quantity desc, l_extendedprice desc, l_discount desc,
                 l_partkey desc, l_suppkey desc, l_tax desc nulls last, l_returnflag desc nulls last,
                 l_linestatus desc nulls last, l_shipdate desc, l_commitdate desc nulls last,
                 l_receiptdate desc, l_shipinstruct desc nulls last, l_shipmode desc nulls last,
                 l_comment desc nulls last) = 1
)
