-- The name and type of every field of the record that each table takes.
WITH feeds(tables, texts, integers, numbers, ladders) AS (
    VALUES (['orderbook_spot', 'orderbook_swap'], ['mkt_type'], ['nonce'], [],
            ['bid_prices', 'bid_volumes', 'ask_prices', 'ask_volumes']),
           (['orderbook_spot'], [], [], ['bid_price', 'bid_volume', 'ask_price', 'ask_volume'], []),
           (['trades_spot'], ['mkt_type', 'side'], ['trade_id'], ['price', 'amount'], []),
           (['trades_swap'], ['mkt_type', 'side', 'trade_id'], ['trade_sequence'], ['price', 'amount'], []),
           (['mark_price_swap'], ['mkt_type'], [], ['mark_price', 'index_price'], []),
           (['open_interest_swap'], ['mkt_type'], [], ['base_volume', 'open_interest_amount'], []),
           (['funding_rate_swap'], ['mkt_type'], ['next_funding_rate_timestamp'], ['funding_rate'], []),
           (['liquidations_swap'], ['side', 'time_in_force', 'order_status'], [], ['price', 'amount'], [])
), per_table AS (
    SELECT unnest(tables) AS target_table, * FROM feeds
)
SELECT target_table, unnest(texts || ['exchange_id', 'symbol']) AS name, 'text' AS type FROM per_table
UNION SELECT target_table, unnest(integers || ['timestamp', 'local_timestamp']), 'integer' FROM per_table
UNION SELECT target_table, unnest(numbers), 'number' FROM per_table
UNION SELECT target_table, unnest(ladders), 'ladder' FROM per_table
