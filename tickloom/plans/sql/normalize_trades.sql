SELECT * EXCLUDE (is_sound) FROM trade_items QUALIFY bool_and(is_sound) OVER (PARTITION BY payload_id)
