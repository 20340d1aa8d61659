"""Schema definitions for all input tables and message bus records.

Timestamps are epoch milliseconds and dates are UTC. ``seq`` is unique within a feed and breaks timestamp ties.
"""

INSTRUMENT_KEY = ("exchange_id", "symbol")
SERIES_KEY = (*INSTRUMENT_KEY, "mkt_type")

SPOT = "spot"
SWAP = "swap"

BOOK_DEPTH = 20

TEXT = "STRING"
INTEGER = "BIGINT"
NUMBER = "DOUBLE"
DOUBLE_ARRAY = "ARRAY<DOUBLE>"

_ENVELOPE_FIELDS = {
    "exchange_id": TEXT,
    "symbol": TEXT,
    "mkt_type": TEXT,
    "timestamp": INTEGER,
    "local_timestamp": INTEGER,
}

FEED_FIELDS = {
    "orderbook": {
        "bid_prices": DOUBLE_ARRAY,
        "bid_volumes": DOUBLE_ARRAY,
        "ask_prices": DOUBLE_ARRAY,
        "ask_volumes": DOUBLE_ARRAY,
        "nonce": INTEGER,
    },
    "trades": {
        "trade_id": TEXT,
        "trade_sequence": INTEGER,
        "side": TEXT,
        "price": NUMBER,
        "amount": NUMBER,
    },
    "mark_price": {"mark_price": NUMBER, "index_price": NUMBER},
    "open_interest": {"base_volume": NUMBER, "open_interest_amount": NUMBER},
    "funding_rate": {"funding_rate": NUMBER, "next_funding_rate_timestamp": INTEGER},
    "liquidations": {
        "price": NUMBER,
        "amount": NUMBER,
        "side": TEXT,
        "time_in_force": TEXT,
        "order_status": TEXT,
    },
}
FEEDS = tuple(FEED_FIELDS)

SPOT_TOP_FIELDS = {
    "bid_price": NUMBER,
    "bid_volume": NUMBER,
    "ask_price": NUMBER,
    "ask_volume": NUMBER,
}

# Bus message payload schemas, keyed by "{feed}_{market}".
RECORD_FIELDS = {
    "orderbook_spot": {
        **_ENVELOPE_FIELDS,
        **FEED_FIELDS["orderbook"],
        **SPOT_TOP_FIELDS,
    },
    "orderbook_swap": {**_ENVELOPE_FIELDS, **FEED_FIELDS["orderbook"]},
    "trades_spot": {
        **_ENVELOPE_FIELDS,
        "trade_id": INTEGER,
        "side": TEXT,
        "price": NUMBER,
        "amount": NUMBER,
    },
    "trades_swap": {**_ENVELOPE_FIELDS, **FEED_FIELDS["trades"]},
    "mark_price_swap": {**_ENVELOPE_FIELDS, **FEED_FIELDS["mark_price"]},
    "open_interest_swap": {**_ENVELOPE_FIELDS, **FEED_FIELDS["open_interest"]},
    "funding_rate_swap": {**_ENVELOPE_FIELDS, **FEED_FIELDS["funding_rate"]},
    "liquidations_swap": {
        **{
            name: dtype
            for name, dtype in _ENVELOPE_FIELDS.items()
            if name != "mkt_type"
        },
        **FEED_FIELDS["liquidations"],
    },
}
OPTIONAL_RECORD_FIELDS = ("local_timestamp", "trade_sequence")


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


TABLE_SCHEMAS = {
    **{
        feed: to_ddl({"seq": INTEGER, **_ENVELOPE_FIELDS, **fields})
        for feed, fields in FEED_FIELDS.items()
    },
    "venue_payloads": """
        payload_id BIGINT, exchange_id STRING, symbol STRING, mkt_type STRING, channel STRING,
        local_timestamp BIGINT, payload STRING""",
    "stream_messages": "msg_id BIGINT, stream_key STRING, published_at TIMESTAMP, data STRING",
    "archive_lines": """
        line_id BIGINT, exchange_id STRING, symbol STRING, mkt_type STRING, kind STRING, archive_date DATE,
        file_name STRING, line_no BIGINT, line STRING""",
    "journal_lines": "line_id BIGINT, account_id BIGINT, exchange_id STRING, line STRING",
    "executor_events": """
        event_id BIGINT, account_id BIGINT, exchange_id STRING, symbol STRING, timestamp BIGINT, kind STRING,
        sig STRUCT<side: STRING, action: STRING, confidence: DOUBLE, reason: STRING, notional_usd: DOUBLE,
                   expected_edge_bps: DOUBLE, cost_bps: DOUBLE>,
        ord STRUCT<id: STRING, client_order_id: STRING, side: STRING, order_type: STRING, status: STRING,
                   price: DOUBLE, average: DOUBLE, amount: DOUBLE, cost: DOUBLE, reduce_only: BOOLEAN>,
        fill STRUCT<id: STRING, order_id: STRING, side: STRING, price: DOUBLE, amount: DOUBLE, cost: DOUBLE,
                    fee: STRUCT<cost: DOUBLE, currency: STRING>, taker_or_maker: STRING>""",
    "account_snapshots": """
        snapshot_id BIGINT, account_id BIGINT, exchange_id STRING, updated_at BIGINT, can_trade BOOLEAN,
        balance STRUCT<asset: STRING, free_usdt: DOUBLE, used_usdt: DOUBLE, total_usdt: DOUBLE,
                       wallet_balance: DOUBLE, available_balance: DOUBLE, unrealized_pnl: DOUBLE,
                       margin_balance: DOUBLE>,
        positions ARRAY<STRUCT<symbol: STRING, side: STRING, contracts: DOUBLE, contract_size: DOUBLE,
                               entry_price: DOUBLE, mark_price: DOUBLE, break_even_price: DOUBLE, notional: DOUBLE,
                               unrealized_pnl: DOUBLE, initial_margin: DOUBLE, maintenance_margin: DOUBLE,
                               liquidation_price: DOUBLE, margin_mode: STRING, timestamp: BIGINT>>""",
    "executor_orders": """
        event_id BIGINT, account_id BIGINT, ts TIMESTAMP, order_id STRING, client_order_id STRING,
        exchange_id STRING, symbol STRING, mkt_type STRING, side STRING, position_side STRING, order_type STRING,
        status STRING, price DOUBLE, amount DOUBLE, notional_usd DOUBLE, reduce_only BOOLEAN, signal_id STRING,
        error STRING""",
    "executor_fills": """
        event_id BIGINT, account_id BIGINT, ts TIMESTAMP, fill_id STRING, order_id STRING, client_order_id STRING,
        exchange_id STRING, symbol STRING, mkt_type STRING, side STRING, price DOUBLE, amount DOUBLE, cost DOUBLE,
        fee_cost DOUBLE, fee_currency STRING, liquidity STRING, trade_id STRING""",
}
TABLE_SCHEMAS["rejected_payloads"] = (
    f"{TABLE_SCHEMAS['venue_payloads']}, reject_reason STRING"
)
