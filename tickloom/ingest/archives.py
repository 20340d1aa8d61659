"""Parse the venues' official historical data from ``archive_lines`` rows into the internal schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (
    integer,
    integer_text,
    json_field,
    json_items,
    number,
    whole_number,
    with_json_document,
    with_columns_evaluated_once,
)
from tickloom.functions.time import utc_day
from tickloom.functions.trades import is_valid_trade
from tickloom.operators.relational import first_per_key, lookup_join, drop_null_rows
from tickloom.schemas import INSTRUMENT_KEY, SERIES_KEY, SPOT, SWAP
from tickloom.venues import CANDLE_LAYOUT, VenueDialect, build_dialect_sql

LINEAGE_COLUMNS = ("line_id", *SERIES_KEY, "archive_date")
TRADE_FIELDS = ("trade_id", "timestamp", "side", "price", "amount")


def _csv_lines(lines_df: DataFrame, kind: str) -> DataFrame:
    return lines_df.filter(f"kind = '{kind}'").selectExpr(
        "*", "split(line, ',') AS fields"
    )


def _csv_field(layout: Sequence[str], name: str) -> str:
    return f"get(fields, {layout.index(name)})"


def _trade_field(name: str) -> str:
    return build_dialect_sql(
        lambda dialect: _csv_field(dialect.trade_archive_layout, name)
    )


def _filter_by_trade_ids(
    df: DataFrame, trade_id_sql: str, trade_ids_df: DataFrame | None
) -> DataFrame:
    """Semi-join to ``trade_ids_df``, if given, on series and trade id to avoid parsing unneeded rows."""
    if trade_ids_df is None:
        return df
    join_keys = ["trade_id", *SERIES_KEY]
    keyed_df = df.withColumn("trade_id", F.expr(trade_id_sql))
    return lookup_join(
        keyed_df,
        trade_ids_df.select(*join_keys),
        join_keys,
        "left_semi",
        materialized=True,
    ).select(*df.columns)


def parse_trade_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line of the daily trade files into ``TRADE_FIELDS`` and a ``usable`` flag.

    Headers, blank lines and malformed lines are flagged as unusable, so layouts do not need a header option.
    """

    def build_side_sql(dialect: VenueDialect) -> str:
        layout = dialect.trade_archive_layout
        if "side" in layout:
            return f"nullif({_csv_field(layout, 'side')}, '')"
        return f"IF(lower({_csv_field(layout, 'buyer_is_maker')}) = 'false', 'buy', 'sell')"

    is_microseconds = f"{_trade_field('timestamp')} RLIKE '^[0-9]{{16}}$'"
    parsed_df = with_columns_evaluated_once(
        _csv_lines(lines_df, "trades"),
        trade_id=f"nullif({integer_text(_trade_field('trade_id'))}, '')",
        timestamp=f"{integer(_trade_field('timestamp'))} div IF({is_microseconds}, 1000, 1)",
        side=build_dialect_sql(build_side_sql),
        price=number(_trade_field("price")),
        amount=number(_trade_field("amount")),
    ).drop("fields")
    has_required_fields = (
        parsed_df["trade_id"].isNotNull() & parsed_df["timestamp"].isNotNull()
    )
    return parsed_df.withColumn(
        "usable", (has_required_fields & is_valid_trade()).eqNullSafe(True)
    )


def archived_trades(
    lines_df: DataFrame, trade_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return the valid trades from the daily CSV files, without deduplicating."""
    lines_df = _filter_by_trade_ids(
        _csv_lines(lines_df, "trades"), _trade_field("trade_id"), trade_ids_df
    ).drop("fields")
    return (
        parse_trade_lines(lines_df)
        .filter("usable")
        .select(*LINEAGE_COLUMNS, *TRADE_FIELDS)
    )


def _spot_page_trades(pages_df: DataFrame, trade_ids_df: DataFrame | None) -> DataFrame:
    """Parse spot pages, which list trades as arrays under a venue-specific pair key, next to the ``last`` cursor."""
    pair_key_sql = "get(array_remove(json_object_keys(get_json_object(line, '$.result')), 'last'), 0)"
    items_sql = json_items(
        f"try_element_at({json_field('document', '.result', 'MAP<STRING, VARIANT>')}, {pair_key_sql})"
    )
    exploded_df = pages_df.filter(f"mkt_type = '{SPOT}'").selectExpr(
        *LINEAGE_COLUMNS, f"posexplode({items_sql}) AS (item_no, item)"
    )
    trades_df = with_columns_evaluated_once(
        _filter_by_trade_ids(exploded_df, json_field("item", "[6]"), trade_ids_df),
        trade_id=json_field("item", "[6]"),
        timestamp=f"try_cast(round({number(json_field('item', '[2]'))} * 1000) AS BIGINT)",
        side=f"CASE {json_field('item', '[3]')} WHEN 'b' THEN 'buy' WHEN 's' THEN 'sell' END",
        price=number(json_field("item", "[0]")),
        amount=number(json_field("item", "[1]")),
    )
    return trades_df.filter(is_valid_trade()).filter("side IS NOT NULL")


def _swap_page_trades(pages_df: DataFrame, trade_ids_df: DataFrame | None) -> DataFrame:
    """Parse swap pages, which list account events. Only execution events are trades."""

    def get_execution_field(path: str) -> str:
        return json_field("item", f".event.Execution.execution.{path}")

    events_sql = json_items("document", ".elements")
    exploded_df = pages_df.filter(f"mkt_type = '{SWAP}'").selectExpr(
        *LINEAGE_COLUMNS, f"posexplode({events_sql}) AS (item_no, item)"
    )
    return with_columns_evaluated_once(
        _filter_by_trade_ids(exploded_df, get_execution_field("uid"), trade_ids_df),
        trade_id=get_execution_field("uid"),
        timestamp=whole_number(get_execution_field("timestamp")),
        side=f"lower({get_execution_field('takerOrder.direction')})",
        price=number(get_execution_field("price")),
        amount=number(get_execution_field("quantity")),
    )


def paged_trades(
    lines_df: DataFrame, trade_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return trades from paginated JSON history, filtered to their archive date and deduplicated across pages."""
    pages_df = with_json_document(lines_df.filter("kind = 'pages'"), "line")
    trades_df = (
        _spot_page_trades(pages_df, trade_ids_df)
        .unionByName(_swap_page_trades(pages_df, trade_ids_df))
        .drop("item")
    )
    same_day_df = trades_df.filter(
        trades_df["trade_id"].isNotNull()
        & (utc_day("timestamp") == trades_df["archive_date"])
    )
    return first_per_key(
        same_day_df, ["trade_id", *SERIES_KEY], ["line_id", "item_no"]
    ).select(*LINEAGE_COLUMNS, *TRADE_FIELDS)


def official_trades(
    lines_df: DataFrame, trade_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return all official trades from CSV files and JSON pages. The result may contain duplicate trade ids.

    ``trade_ids_df`` is an optional materialized DataFrame of series and trade ids to filter by. For non-matching
    records, only the id is parsed.
    """
    return archived_trades(lines_df, trade_ids_df).unionByName(
        paged_trades(lines_df, trade_ids_df)
    )


def official_mark_prices(lines_df: DataFrame) -> DataFrame:
    """Return one mark price per instrument and candle, using the candle's close price and close time.

    The index price is not available and is set to 0.
    """
    candles_df = with_columns_evaluated_once(
        _csv_lines(lines_df, "candles"),
        timestamp=integer(_csv_field(CANDLE_LAYOUT, "close_time")),
        mark_price=number(_csv_field(CANDLE_LAYOUT, "close")),
    )
    prices_df = candles_df.selectExpr(
        *LINEAGE_COLUMNS, "timestamp", "mark_price", "0D AS index_price"
    )
    return first_per_key(
        drop_null_rows(prices_df), ["timestamp", *INSTRUMENT_KEY], ["line_id"]
    )


def trade_file_summary(lines_df: DataFrame) -> DataFrame:
    """Return each daily trade file's line count, and the count, time range and volume of its valid trades."""
    return (
        parse_trade_lines(lines_df)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(usable) AS trade_count"),
            F.expr("min(timestamp) FILTER (WHERE usable) AS first_timestamp"),
            F.expr("max(timestamp) FILTER (WHERE usable) AS last_timestamp"),
            F.expr("sum(amount) FILTER (WHERE usable) AS total_amount"),
        )
    )
