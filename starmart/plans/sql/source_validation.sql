select l_orderkey, l_linenumber, l_loaded_at, rule_name from (
    select l_orderkey, l_linenumber, l_loaded_at, 'neg_discount' as rule_name from order_lines where l_discount < 0
    union all select l_orderkey, l_linenumber, l_loaded_at, 'high_discount' from order_lines where l_discount > 0.10
    union all select l_orderkey, l_linenumber, l_loaded_at, 'bad_tax' from order_lines
      where l_tax is null or l_tax < 0 or l_tax > 0.08
    union all select l_orderkey, l_linenumber, l_loaded_at, 'bad_return_flag' from order_lines
      where l_returnflag is null or l_returnflag not in ('R', 'A', 'N')
    union all select l_orderkey, l_linenumber, l_loaded_at, 'bad_ship_mode' from order_lines
      where l_shipmode is null or l_shipmode not in ('REG AIR', 'MAIL', 'RAIL', 'SHIP', 'TRUCK', 'AIR', 'FOB')
    union all select l_orderkey, l_linenumber, l_loaded_at, 'missing_commit' from order_lines where l_commitdate is null
    union all select l_orderkey, l_linenumber, l_loaded_at, 'receipt_before_ship' from order_lines
      where l_receiptdate < l_shipdate
)
