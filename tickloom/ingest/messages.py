"""Encode and decode message bus messages: a ``md:{venue}:{market}:{BASE-QUOTE}:{feed}`` key and one JSON record."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (
    is_json_object,
    json_field,
    json_numbers,
    json_string,
    number,
    whole_number,
    with_json_document,
    with_columns_evaluated_once,
)
from tickloom.ingest import payloads as raw
from tickloom.operators.relational import union_all
from tickloom.schemas import (
    INTEGER,
    DOUBLE_ARRAY,
    NUMBER,
    OPTIONAL_RECORD_FIELDS,
    RECORD_FIELDS,
    SERIES_KEY,
    SPOT,
    SWAP,
    TEXT,
)

# Field name -> {table: type} for every record field, in alphabetical order.
_FIELD_TYPES = {
    name: {
        table: fields[name] for table, fields in RECORD_FIELDS.items() if name in fields
    }
    for name in sorted(set().union(*RECORD_FIELDS.values()))
}

_FIELD_PARSERS = {
    TEXT: json_string,
    DOUBLE_ARRAY: json_numbers,
    NUMBER: lambda document, path: number(json_field(document, path)),
    INTEGER: lambda document, path: whole_number(json_field(document, path)),
}


def _record_json(feed: str) -> str:
    """Build SQL that serializes a feed's ``record`` to JSON, including its payload's series key and receive time."""

    def serialize(market: str) -> str:
        field_exprs = {
            name: name if name in (*SERIES_KEY, "local_timestamp") else f"record.{name}"
            for name in RECORD_FIELDS[f"{feed}_{market}"]
        }
        if (feed, market) == ("trades", SPOT):
            field_exprs["trade_id"] = whole_number("record.trade_id")
        struct_args = ", ".join(
            f"'{name}', {expr}" for name, expr in field_exprs.items()
        )
        return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"

    if f"{feed}_{SPOT}" not in RECORD_FIELDS:
        return serialize(SWAP)
    return f"IF(mkt_type = '{SPOT}', {serialize(SPOT)}, {serialize(SWAP)})"


def _with_messages(validated_df: DataFrame, *feeds: str) -> DataFrame:
    record_fields = validated_df.schema["records"].dataType.elementType.names
    feed_expr = "record.feed" if "feed" in record_fields else repr(feeds[0])
    data_branches = " ".join(
        f"WHEN '{name}' THEN {_record_json(name)}" for name in feeds
    )
    message_struct = f"""named_struct(
        'item_no', {"record.item_no" if "item_no" in record_fields else 0},
        'stream_key', concat_ws(':', 'md', exchange_id, mkt_type, replace(symbol, '/', '-'), {feed_expr}),
        'timestamp', record.timestamp,
        'data', CASE {feed_expr} {data_branches} END)"""
    messages_expr = f"IF(reject_reason IS NULL, transform(records, record -> {message_struct}), NULL) AS messages"
    return validated_df.selectExpr(*raw.PAYLOAD_COLUMNS, "reject_reason", messages_expr)


def encode_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload with either an array of ``messages`` to publish or a ``reject_reason``."""
    unknown_channel_df = payloads.filter(
        ~F.col("channel").isin(*raw.CHANNELS)
    ).withColumn("reject_reason", F.lit("bad_channel"))
    return union_all(
        [
            _with_messages(raw.judge_books(payloads), "orderbook"),
            _with_messages(raw.judge_trades(payloads), "trades"),
            _with_messages(raw.judge_derivatives(payloads), *raw.DERIVATIVE_FEEDS),
            _with_messages(raw.judge_liquidations(payloads), "liquidations"),
            unknown_channel_df,
        ]
    )


def _targets_any_table(tables: Iterable[str]) -> str:
    return f"target_table IN ({', '.join(map(repr, tables))})"


def _read_field(name: str) -> str:
    """Build SQL that parses a field as its type in the row's target table, yielding null on a type mismatch.

    The result is cast to a string if the field's type differs between tables.
    """
    type_by_table = _FIELD_TYPES[name]
    distinct_types = sorted(set(type_by_table.values()))
    branches = []
    for field_type in distinct_types:
        parsed_expr = _FIELD_PARSERS[field_type]("document", f".{name}")
        table_condition = _targets_any_table(
            table for table in type_by_table if type_by_table[table] == field_type
        )
        branches.append(
            f"WHEN {table_condition} THEN {parsed_expr if len(distinct_types) == 1 else f'string({parsed_expr})'}"
        )
    return f"CASE {' '.join(branches)} END AS {name}"


def decode_messages(
    messages: DataFrame, tables: Collection[str] | None = None
) -> DataFrame:
    """Parse and validate messages, adding ``target_table``, the typed record fields, ``status`` and ``bad_field``.

    The status is the first failed check among ``bad_key``, ``unknown_feed``, ``bad_json``, ``missing_field`` and
    ``bad_type``, or ``ok`` if all pass. If several fields fail that check, ``bad_field`` is the first alphabetically.
    ``trade_id`` is a string for both markets, and a missing ``local_timestamp`` defaults to the publish time. If
    ``tables`` is given, messages for other tables are filtered out before parsing.
    """
    key_parts = "split(stream_key, ':')"
    target_table_expr = f"IF(size({key_parts}) >= 5, concat(substring_index(stream_key, ':', -1), '_', get({key_parts}, 2)), NULL)"
    documents_df = with_json_document(
        messages.selectExpr("*", f"{target_table_expr} AS target_table"), "data"
    )
    if tables is not None:
        documents_df = documents_df.filter(_targets_any_table(tables))

    def build_first_null_field_sql(names: Iterable[str], raw_predicate: str) -> str:
        branches = (
            f"WHEN {name} IS NULL AND {_targets_any_table(_FIELD_TYPES[name])} AND {json_field('document', f'.{name}')} {raw_predicate} "
            f"THEN '{name}'"
            for name in names
        )
        return f"IF(is_object, CASE {' '.join(branches)} END, NULL)"

    required_fields = [
        name for name in _FIELD_TYPES if name not in OPTIONAL_RECORD_FIELDS
    ]
    parsed_df = documents_df.selectExpr(
        "*",
        f"{is_json_object('document')} AS is_object",
        *map(_read_field, _FIELD_TYPES),
    )
    validated_df = parsed_df.selectExpr(
        "* EXCEPT (document)",
        f"{build_first_null_field_sql(required_fields, 'IS NULL')} AS missing",
        f"{build_first_null_field_sql(_FIELD_TYPES, 'IS NOT NULL')} AS mistyped",
    )
    status_expr = f"""CASE WHEN target_table IS NULL THEN 'bad_key'
                      WHEN NOT {_targets_any_table(RECORD_FIELDS)} THEN 'unknown_feed'
                      WHEN NOT is_object THEN 'bad_json'
                      WHEN missing IS NOT NULL THEN 'missing_field'
                      WHEN mistyped IS NOT NULL THEN 'bad_type'
                      ELSE 'ok' END"""
    field_exprs = {name: name for name in _FIELD_TYPES}
    field_exprs["local_timestamp"] = (
        "coalesce(local_timestamp, unix_millis(published_at))"
    )
    decoded_df = with_columns_evaluated_once(
        validated_df,
        status=status_expr,
        bad_field="coalesce(missing, mistyped)",
        **field_exprs,
    )
    return decoded_df.drop("is_object", "missing", "mistyped")


def valid_records(
    messages: DataFrame, tables: Collection[str] | None = None
) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return (
        decode_messages(messages, tables)
        .filter("status = 'ok'")
        .drop("data", "status", "bad_field")
    )
