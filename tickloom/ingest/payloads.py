"""Parse the venues' raw JSON payloads into validated records.

A payload is accepted or rejected as a whole. Each ``judge_*`` function returns one row per payload in its channels,
with a ``records`` array and a ``reject_reason`` that is null if every record is valid. ``accepted_records`` and
``rejected`` split that result. Nothing here shuffles, so it works on both batch and streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (
    is_json_object,
    json_field,
    json_items,
    number,
    whole_number,
    with_json_document,
    with_columns_evaluated_once,
)
from tickloom.schemas import BOOK_DEPTH, FEED_FIELDS, INTEGER, SERIES_KEY, SPOT
from tickloom.venues import VenueDialect, build_dialect_sql

PAYLOAD_COLUMNS = ("payload_id", *SERIES_KEY, "channel", "local_timestamp", "payload")

# For each derivatives channel, the feeds it supplies and the JSON paths of their fields.
_MARK_PATHS = {"mark_price": ".markPrice", "index_price": ".indexPrice"}
_DERIVATIVE_PATHS = {
    "mark_price": {
        "mark_price": _MARK_PATHS,
        "funding_rate": {
            "funding_rate": ".info.r",
            "next_funding_rate_timestamp": ".info.T",
        },
    },
    "ticker": {
        "mark_price": _MARK_PATHS,
        "funding_rate": {
            "funding_rate": ".info.funding_rate",
            "next_funding_rate_timestamp": ".info.next_funding_rate_time",
        },
        "open_interest": {
            "base_volume": ".baseVolume",
            "open_interest_amount": ".info.openInterest",
        },
    },
    "open_interest": {
        "open_interest": {
            "base_volume": ".baseVolume",
            "open_interest_amount": ".openInterestAmount",
        }
    },
    "funding_rate": {
        "funding_rate": {
            "funding_rate": ".fundingRate",
            "next_funding_rate_timestamp": ".nextFundingTimestamp",
        }
    },
}

DERIVATIVE_FEEDS = ("mark_price", "funding_rate", "open_interest")
CHANNELS = ("orderbook", "trades", "liquidations", *_DERIVATIVE_PATHS)


def _parse_documents(payloads: DataFrame, *channels: str) -> DataFrame:
    return with_json_document(
        payloads.filter(F.col("channel").isin(*channels)), "payload"
    )


def _named_struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def _default_if_absent(raw_expr: str, parsed_expr: str, default: str) -> str:
    """Build SQL that applies the default only to a missing field, not to one that fails to parse."""
    return f"IF({raw_expr} IS NULL, {default}, {parsed_expr})"


def _event_time(raw_expr: str) -> str:
    return _default_if_absent(raw_expr, whole_number(raw_expr), "local_timestamp")


def _required_field_checks(*names: str) -> dict[str, str]:
    return {name: f"record.{name} IS NULL" for name in names}


def _validate_records(
    documents_df: DataFrame, records_expr: str, reject_conditions: Mapping[str, str]
) -> DataFrame:
    """Evaluate ``records_expr`` and set ``reject_reason`` from the first condition that any record matches.

    ``records_expr`` must yield null for a malformed document, which is rejected as ``bad_json``.
    """
    branches = " ".join(
        f"WHEN exists(records, record -> {condition}) THEN 'bad_{name}'"
        for name, condition in reject_conditions.items()
    )
    return with_columns_evaluated_once(documents_df, records=records_expr).selectExpr(
        *PAYLOAD_COLUMNS,
        "records",
        f"CASE WHEN records IS NULL THEN 'bad_json' {branches} END AS reject_reason",
    )


def judge_books(payloads: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Parse and validate order books, truncated to ``depth`` levels.

    Spot records also include the top of book, so they require both a bid and an ask.
    """
    documents_df = _parse_documents(payloads, "orderbook")
    level_fields, top_of_book_fields = {}, {}
    for side in ("bid", "ask"):
        levels = f"slice({json_items('document', f'.{side}s')}, 1, {depth})"
        for index, field in enumerate(("price", "volume")):
            raw_values = (
                f"transform({levels}, level -> {json_field('level', f'[{index}]')})"
            )
            level_fields[f"{side}_{field}s"] = (
                f"transform({raw_values}, text -> {number('text')})"
            )
            top_value = number(json_field("document", f".{side}s[0][{index}]"))
            top_of_book_fields[f"{side}_{field}"] = (
                f"IF(mkt_type = '{SPOT}', {top_value}, NULL)"
            )

    def build_nonce_sql(dialect: VenueDialect) -> str:
        raw_nonce = json_field("document", ".nonce")
        if not dialect.has_nonce:
            return "0L"
        return (
            whole_number(raw_nonce)
            if dialect.always_sends_nonce
            else _default_if_absent(raw_nonce, whole_number(raw_nonce), "0L")
        )

    base_fields = {
        "timestamp": _event_time(json_field("document", ".timestamp")),
        "nonce": build_dialect_sql(build_nonce_sql),
    }
    reject_conditions = {
        name: f"forall(record.{name}, value -> value IS NOT NULL) IS NOT TRUE"
        for name in level_fields
    }
    reject_conditions |= _required_field_checks(*base_fields)
    reject_conditions["top_of_book"] = (
        f"mkt_type = '{SPOT}' AND (record.bid_price IS NULL OR record.ask_price IS NULL)"
    )
    records_expr = f"IF({is_json_object('document')}, array({_named_struct({**base_fields, **level_fields, **top_of_book_fields})}), NULL)"
    return _validate_records(documents_df, records_expr, reject_conditions)


def judge_trades(payloads: DataFrame) -> DataFrame:
    """Parse and validate trades. ``item_no`` is each trade's index in the original payload."""

    def build_sequence_sql(dialect: VenueDialect) -> str:
        if dialect.trade_sequence_path:
            return whole_number(json_field("item", dialect.trade_sequence_path))
        return (
            "bigint(NULL)"
            if dialect.fixed_trade_sequence is None
            else f"{dialect.fixed_trade_sequence}L"
        )

    trade_id = json_field("item", ".id")
    fields = {
        "item_no": "item_no",
        "timestamp": _event_time(json_field("item", ".timestamp")),
        "trade_id": f"IF(mkt_type = '{SPOT}' AND {whole_number(trade_id)} IS NULL, NULL, {trade_id})",
        "trade_sequence": build_dialect_sql(build_sequence_sql),
        "side": json_field("item", ".side"),
        "price": number(json_field("item", ".price")),
        "amount": number(json_field("item", ".amount")),
    }
    is_padding = f"""{build_dialect_sql(lambda dialect: dialect.pads_trades)}
        AND record.price IS NOT NULL AND record.amount IS NOT NULL AND least(record.price, record.amount) <= 0"""
    items_expr = f"transform({json_items('document')}, (item, item_no) -> {_named_struct(fields)})"
    records_expr = f"filter({items_expr}, record -> NOT ({is_padding}))"
    return _validate_records(
        _parse_documents(payloads, "trades"),
        records_expr,
        _required_field_checks("trade_id", "side", "price", "amount", "timestamp"),
    )


def judge_liquidations(payloads: DataFrame) -> DataFrame:
    """Parse and validate liquidations. All fields are required, including the venue's timestamp."""
    fields = {
        "timestamp": whole_number(json_field("item", ".info.T")),
        "price": number(json_field("item", ".info.p")),
        "amount": number(json_field("item", ".info.q")),
        "side": json_field("item", ".info.S"),
        "time_in_force": json_field("item", ".info.f"),
        "order_status": json_field("item", ".info.X"),
    }
    records_expr = f"transform({json_items('document')}, (item, item_no) -> {_named_struct({'item_no': 'item_no', **fields})})"
    return _validate_records(
        _parse_documents(payloads, "liquidations"),
        records_expr,
        _required_field_checks(*fields),
    )


def judge_derivatives(payloads: DataFrame) -> DataFrame:
    """Parse and validate mark prices, funding rates and open interest, with one record per ``feed`` in a payload."""
    feeds = DERIVATIVE_FEEDS

    def build_field_sql(feed: str, field: str) -> str:
        branches = (
            f"WHEN '{channel}' THEN {json_field('document', feed_paths[feed][field])}"
            for channel, feed_paths in _DERIVATIVE_PATHS.items()
            if feed in feed_paths
        )
        raw_expr = f"CASE channel {' '.join(branches)} END"
        parsed_expr = (
            whole_number(raw_expr)
            if FEED_FIELDS[feed][field] == INTEGER
            else number(raw_expr)
        )
        if field == "index_price":
            is_required = build_dialect_sql(
                lambda dialect: dialect.always_sends_index_price
            )
            return _default_if_absent(
                raw_expr,
                parsed_expr,
                f"IF({is_required} OR channel <> 'mark_price', NULL, 0D)",
            )
        return parsed_expr

    def build_feed_condition(feed: str) -> str:
        channels = ", ".join(
            f"'{channel}'"
            for channel, feed_paths in _DERIVATIVE_PATHS.items()
            if feed in feed_paths
        )
        if feed == "funding_rate":
            includes_funding = build_dialect_sql(
                lambda dialect: dialect.funding_in_mark_price
            )
            return f"channel IN ({channels}) AND (channel <> 'mark_price' OR {includes_funding})"
        return f"channel IN ({channels})"

    def build_record_sql(feed: str) -> str:
        fields = {
            field: field if field_feed == feed else "NULL"
            for field_feed in feeds
            for field in FEED_FIELDS[field_feed]
        }
        return f"IF({build_feed_condition(feed)}, {_named_struct({'feed': repr(feed), 'timestamp': 'timestamp', **fields})}, NULL)"

    raw_timestamp = f"""IF(channel = 'funding_rate',
        {json_field("document", ".fundingTimestamp")}, {json_field("document", ".timestamp")})"""
    documents_df = _parse_documents(payloads, *_DERIVATIVE_PATHS).selectExpr(
        "*",
        f"{_event_time(raw_timestamp)} AS timestamp",
        *(
            f"{build_field_sql(feed, field)} AS {field}"
            for feed in feeds
            for field in FEED_FIELDS[feed]
        ),
    )
    reject_conditions = _required_field_checks("timestamp") | {
        field: f"record.feed = '{feed}' AND record.{field} IS NULL"
        for feed in feeds
        for field in FEED_FIELDS[feed]
    }
    records_expr = f"IF({is_json_object('document')}, array_compact(array({', '.join(map(build_record_sql, feeds))})), NULL)"
    return _validate_records(documents_df, records_expr, reject_conditions)


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Explode the accepted payloads into one row per record."""
    accepted_df = validated_df.filter("reject_reason IS NULL")
    records_df = accepted_df.select(
        "payload_id", *SERIES_KEY, "local_timestamp", F.inline("records")
    )
    leading_columns = [
        name
        for name in ("payload_id", "item_no", "feed", *SERIES_KEY, "timestamp")
        if name in records_df.columns
    ]
    return records_df.select(
        *leading_columns, *records_df.drop(*leading_columns).columns
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected payloads, unchanged, with their ``reject_reason``."""
    return validated_df.filter("reject_reason IS NOT NULL").select(
        *PAYLOAD_COLUMNS, "reject_reason"
    )
