SELECT * EXCLUDE (width_s) FROM trade_flow_bars WHERE width_s = 10
