SELECT *, -source_row AS fill_id FROM trade_records WHERE is_current
