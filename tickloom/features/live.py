"""Compute the features that a live message bus consumer sees after each message.

Per instrument, the consumer keeps an order book buffer and a trade buffer for each market. Messages are appended in
publication order, even if late, and entries more than three seconds older than the new message are evicted from the
front. A buffer's ``clock`` is its high-water mark, the maximum timestamp seen so far. The buffer holds exactly the
messages that arrived while the clock was within three seconds of its current value. Because the clock is monotonic,
history can be split into partitions and processed in parallel, so no instrument is limited to a single task.

A message more than three seconds behind the clock is stale: its buffer is not ready (spans less than ``MIN_SPAN_MS``)
after it, and it falls outside the windows of every later message that leaves the buffer ready. Stale messages skip the
window computation, so a far-future timestamp that pins the clock adds no window work for the messages that follow it.
"""

from collections.abc import Collection
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.features.flow import TRAILING_WIDTHS_S
from tickloom.features.live_windows import (
    FEED_KEY,
    MIN_SPAN_MS,
    PART_ROWS,
    RETENTION_MS,
    make_instrument_kernel,
    with_windows,
)
from tickloom.functions import book
from tickloom.functions.book import TOP_COLUMNS
from tickloom.functions.trades import signed_by_side
from tickloom.operators.relational import union_all, with_group_aggregates
from tickloom.operators.running import highest, last_non_null, running
from tickloom.operators.timeline import (
    CHUNK_ROWS,
    POSITION_COLUMN,
    Timeline,
    range_partition_and_sort,
)
from tickloom.schemas import INSTRUMENT_KEY, SPOT, SWAP
from tickloom.session import materialize

BUFFERED_FEEDS = ("orderbook_spot", "orderbook_swap", "trades_spot", "trades_swap")
GAUGE_FEEDS = ("mark_price_swap", "open_interest_swap")
LIVE_TABLES = (*BUFFERED_FEEDS, *GAUGE_FEEDS)

EVENT_SCHEMA = """msg_id BIGINT, exchange_id STRING, symbol STRING, feed STRING, timestamp BIGINT, published_ms BIGINT,
    best_bid DOUBLE, best_ask DOUBLE, bid_volume DOUBLE, ask_volume DOUBLE, value DOUBLE"""

# SQL expression for each feature, evaluated on the latest message of each feed.
FEATURES = {
    "best_bid": "orderbook_swap.best_bid",
    "best_ask": "orderbook_swap.best_ask",
    "micro_price_swap": "orderbook_swap.micro_price",
    **{
        f"mid_price_{market}": f"(orderbook_{market}.best_bid + orderbook_{market}.best_ask) / 2"
        for market in (SWAP, SPOT)
    },
    "spread_swap": "orderbook_swap.best_ask - orderbook_swap.best_bid",
    "spot_obi_l1": "orderbook_spot.obi_l1",
    "spot_obi_l5": "orderbook_spot.value",
    "swap_obi_l1": "orderbook_swap.obi_l1",
    "swap_obi_l5": "orderbook_swap.value",
    "mark_price": "mark_price_swap.value",
    "open_interest": "open_interest_swap.value",
    **{
        f"{market}_ob_ofi_{width}s": f"orderbook_{market}.flow_{width}s"
        for market in (SPOT, SWAP)
        for width in TRAILING_WIDTHS_S
    },
    **{
        f"{market}_trade_flow_{width}s": f"trades_{market}.flow_{width}s"
        for market in (SWAP, SPOT)
        for width in TRAILING_WIDTHS_S
    },
}

_IS_STALE = f"timestamp < clock - {RETENTION_MS}"

# State fields that the features read from each feed's latest message.
_WINDOW_FIELDS = {
    "span_ms": pa.int64(),
    **{f"flow_{width}s": pa.float64() for width in TRAILING_WIDTHS_S},
}
_QUOTE_FIELDS = {
    "timestamp": pa.int64(),
    **dict.fromkeys(["best_bid", "best_ask", "micro_price", "obi_l1"], pa.float64()),
}
_STATE_FIELDS_BY_FEED = {
    feed: {"value": pa.float64()}
    | (_WINDOW_FIELDS if feed in BUFFERED_FEEDS else {})
    | (_QUOTE_FIELDS if "orderbook" in feed else {})
    for feed in LIVE_TABLES
}
_STATE_SCHEMA = pa.schema(
    {
        "msg_id": pa.int64(),
        **dict.fromkeys(INSTRUMENT_KEY, pa.string()),
        "published_ms": pa.int64(),
    }
    | {feed: pa.struct(fields) for feed, fields in _STATE_FIELDS_BY_FEED.items()}
)


def _is_event(symbols: Collection[str] | None) -> Column:
    is_live = F.col("target_table").isin(*LIVE_TABLES) & (
        F.isnull("bid_prices") | book.is_quote()
    )
    return is_live if symbols is None else is_live & F.col("symbol").isin(*symbols)


def _event_values() -> list[Column | str]:
    value = F.coalesce(
        signed_by_side("price * amount"),
        "mark_price",
        "open_interest_amount",
        book.imbalance(5),
    )
    return [
        "timestamp",
        F.expr("unix_millis(published_at) AS published_ms"),
        *TOP_COLUMNS,
        value.alias("value"),
    ]


def live_events(
    records: DataFrame, symbols: Collection[str] | None = None
) -> DataFrame:
    """Convert valid bus records to ``EVENT_SCHEMA``, dropping order book snapshots that are not tradable quotes.

    ``value`` is a book's five-level imbalance, a trade's signed turnover, or the mark price or open interest.
    """
    events = records.withColumns(book.top_of_book()).where(_is_event(symbols))
    return events.select(
        "msg_id", *INSTRUMENT_KEY, F.expr("target_table AS feed"), *_event_values()
    )


def to_consumed_events(
    decoded: DataFrame, symbols: Collection[str] | None = None
) -> DataFrame:
    """Convert every decoded message to ``EVENT_SCHEMA`` and add ``main_value``.

    ``main_value`` is the best bid, trade price, mark price or open interest. The instrument key is null for invalid
    messages, and ``feed`` is set only for valid messages that ``live_events`` would keep.
    """
    is_valid = F.col("status") == "ok"
    return decoded.withColumns(book.top_of_book()).select(
        "msg_id",
        *(F.when(is_valid, F.col(name)).alias(name) for name in INSTRUMENT_KEY),
        F.when(is_valid & _is_event(symbols), F.col("target_table")).alias("feed"),
        *_event_values(),
        F.expr(
            "coalesce(best_bid, price, mark_price, open_interest_amount) AS main_value"
        ),
    )


def measure_lists(
    events: DataFrame, chunk_rows: int = CHUNK_ROWS, part_rows: int = PART_ROWS
) -> DataFrame:
    """Deduplicate ``events`` and add the buffer state after each order book or trade message.

    No task holds more than ``part_rows`` messages at a time, regardless of their timestamps.
    """
    events, timeline = range_partition_and_sort(
        events.distinct(), INSTRUMENT_KEY, ["msg_id"], chunk_rows
    )
    buffered_events = events.where(F.col("feed").isin(*BUFFERED_FEEDS))
    events_with_clock = running(
        buffered_events, replace(timeline, keys=FEED_KEY), clock=highest("timestamp")
    )
    windowed_events = with_windows(
        events_with_clock.where(f"NOT {_IS_STALE}"),
        part_rows if buffered_events.count() > part_rows else None,
    )
    return materialize(
        union_all(
            [
                windowed_events,
                events_with_clock.where(_IS_STALE),
                events.where(F.col("feed").isin(*GAUGE_FEEDS)),
            ]
        )
    )


def retained_events(events: DataFrame, small_lists: bool = False) -> DataFrame:
    """Return the events needed to restore the consumer's full state when replayed before later events.

    An event retained from the full input is also retained from any subset that contains it, so this can be applied
    incrementally, in any order.
    """
    events_with_max = with_group_aggregates(
        events,
        FEED_KEY,
        small_lists,
        last_clock="max(timestamp)",
        last_id="max(msg_id)",
    )
    return events_with_max.where(
        f"feed IN {BUFFERED_FEEDS} AND timestamp >= last_clock - {RETENTION_MS} OR msg_id = last_id"
    )


def buffer_entries(events: DataFrame, small_lists: bool = False) -> DataFrame:
    """Return each feed's final buffer: the first event within three seconds of its clock and all later arrivals."""
    events_with_clock = with_group_aggregates(
        events, FEED_KEY, small_lists, clock="max(timestamp)"
    )
    events_with_head = with_group_aggregates(
        events_with_clock,
        FEED_KEY,
        small_lists,
        head=f"min(IF({_IS_STALE}, NULL, msg_id))",
    )
    return events_with_head.where("msg_id >= head").selectExpr(*events.columns)


def _with_quote_terms(events: DataFrame) -> DataFrame:
    imbalance = F.expr("(bid_volume - ask_volume) / (bid_volume + ask_volume)")
    return events.withColumns(
        {"micro_price": book.micro_price(epsilon=0.0), "obi_l1": imbalance}
    )


def _features_from_states(states: DataFrame) -> DataFrame:
    return states.where(
        " AND ".join(f"{feed}.span_ms >= {MIN_SPAN_MS}" for feed in BUFFERED_FEEDS)
    ).selectExpr(
        "msg_id",
        *INSTRUMENT_KEY,
        "published_ms",
        "greatest(orderbook_spot.timestamp, orderbook_swap.timestamp) AS feature_ts",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def live_features(
    windowed_events: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute ``FEATURES`` after each message for which all four buffers span at least two seconds."""
    state = {
        feed: last_non_null(f"IF(feed = '{feed}', struct({', '.join(fields)}), NULL)")
        for feed, fields in _STATE_FIELDS_BY_FEED.items()
    }
    timeline = Timeline(
        INSTRUMENT_KEY, POSITION_COLUMN, None, chunk_rows, has_bursts=False
    )
    return _features_from_states(
        running(_with_quote_terms(windowed_events), timeline, **state)
    )


def single_shuffle_features(events: DataFrame) -> DataFrame:
    """Compute the same features as ``live_features`` in one shuffle, for at most ``PART_ROWS`` events per instrument.

    Events retained from earlier batches (``was_held``), and any with a lower ``msg_id`` for the same instrument, only
    populate the buffers and produce no output row.
    """
    grouped = _with_quote_terms(events).groupBy(*INSTRUMENT_KEY)
    return _features_from_states(
        grouped.applyInArrow(
            make_instrument_kernel(_STATE_SCHEMA), from_arrow_schema(_STATE_SCHEMA)
        )
    )
